"""CLI entry point. Run with ``python -m blotter`` or pass this file to ``spark-submit``."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main())
