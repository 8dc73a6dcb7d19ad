"""Entry point for ``python -m pricewright`` and ``spark-submit``."""

import sys

from pricewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
