"""Run with ``python -m pagestrata.llm``."""

import sys

from pagestrata.llm.cli import main

sys.exit(main())
