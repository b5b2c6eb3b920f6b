"""Run with ``python -m changefold``, or pass this file to spark-submit."""

import sys

from changefold.cli import main

if __name__ == "__main__":
    sys.exit(main())
