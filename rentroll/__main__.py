"""Entry point for `python -m rentroll` and for `spark-submit`."""

import sys

from rentroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
