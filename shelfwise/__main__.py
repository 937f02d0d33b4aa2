"""Entry point for ``python -m shelfwise`` and ``spark-submit``."""

import sys

from shelfwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
