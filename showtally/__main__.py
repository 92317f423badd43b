"""Entry point for ``python -m showtally``; can also be passed to ``spark-submit``."""

import sys

from showtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
