"""CLI entry point for ``python -m barmart`` and ``spark-submit``."""

import sys

from barmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
