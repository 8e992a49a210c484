"""Entry point for ``python -m itinera PLAN SOURCE_DIR``. This file can also be passed to ``spark-submit``."""

import sys

from itinera.cli import main

if __name__ == "__main__":
    sys.exit(main())
