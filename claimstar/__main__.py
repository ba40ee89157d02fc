"""Run the command line with ``python -m claimstar``, or pass this file to ``spark-submit``."""

import sys

from claimstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
