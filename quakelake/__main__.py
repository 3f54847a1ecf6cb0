"""Run the CLI with `python -m quakelake`, or by passing this file to `spark-submit`."""

import sys

from quakelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
