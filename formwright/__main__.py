"""Entry point for ``python -m formwright`` and ``spark-submit``."""

import sys

from formwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
