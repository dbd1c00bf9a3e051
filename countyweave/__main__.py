"""Run a job with ``python -m countyweave``."""

import sys

from countyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
