"""Corpus CLI entry point for ``python -m boardpulse.llm`` and ``spark-submit``."""

import sys

from boardpulse.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
