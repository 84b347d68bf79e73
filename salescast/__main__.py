"""CLI entry point for ``python -m salescast`` and ``spark-submit``."""

import sys

from salescast.cli import main

if __name__ == "__main__":
    sys.exit(main())
