"""DataFrame-to-DataFrame transformations. Operators hold the logic; jobs handle side effects."""
