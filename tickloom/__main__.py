"""CLI entry point: run `python -m tickloom` or pass this file to `spark-submit`."""

import sys

from tickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
