"""Entry point for `python -m shoal` and for `spark-submit`."""

import sys

from shoal.cli import main

if __name__ == "__main__":
    sys.exit(main())
