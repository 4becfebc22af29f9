"""Entry point for ``python -m boardpulse`` and ``spark-submit boardpulse/__main__.py``."""

import sys

from boardpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
