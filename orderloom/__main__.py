"""Entry point for ``python -m orderloom``. This file can also be passed to ``spark-submit``."""

import sys

from orderloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
