"""Entry point: run with ``python -m pagestrata``, or pass this file to ``spark-submit``."""

import sys

from pagestrata.cli import main

sys.exit(main())
