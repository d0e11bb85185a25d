"""CLI entry point for ``python -m ladderlens`` and ``spark-submit``."""

import sys

from ladderlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
