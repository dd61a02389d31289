"""CLI entry point for `python -m dockwise` and `spark-submit`."""

import sys

from dockwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
