"""Entry point for ``python -m loadbay`` and ``spark-submit``."""

import sys

from loadbay.cli import main

if __name__ == "__main__":
    sys.exit(main())
