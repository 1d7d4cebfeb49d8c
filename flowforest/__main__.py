"""Entry point for ``python -m flowforest``."""

import sys

from flowforest.cli import main

if __name__ == "__main__":
    sys.exit(main())
