"""CLI entry point for ``python -m foliomark`` and ``spark-submit``."""

import sys

from foliomark.cli import main

sys.exit(main())
