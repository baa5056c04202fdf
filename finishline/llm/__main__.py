"""CLI entry point for the corpus jobs: ``python -m finishline.llm JOB DATA_DIR``."""

import sys

from finishline.cli import main
from finishline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
