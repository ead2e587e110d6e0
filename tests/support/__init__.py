"""Independent, unoptimized reference implementations and small test datasets."""
