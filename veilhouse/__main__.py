"""CLI entry point for ``python -m veilhouse`` and ``spark-submit``."""

import sys

from veilhouse.cli import main

sys.exit(main())
