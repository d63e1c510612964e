"""CLI entry point. Run `python -m ledgerwatch`, or pass this file to `spark-submit`."""

import sys

from ledgerwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
