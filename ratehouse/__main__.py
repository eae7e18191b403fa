"""Entry point for ``python -m ratehouse`` and for ``spark-submit``."""

import sys

from ratehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
