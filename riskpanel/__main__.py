"""Entry point for ``python -m riskpanel`` and ``spark-submit``."""

import sys

from riskpanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
