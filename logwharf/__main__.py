import sys

from logwharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
