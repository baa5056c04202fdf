"""CLI entry point for ``python -m finishline`` and ``spark-submit``."""

import sys

from finishline.cli import main

if __name__ == "__main__":
    sys.exit(main())
