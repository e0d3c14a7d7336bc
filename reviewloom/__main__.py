"""CLI entry point for `python -m reviewloom` and spark-submit."""

import sys

from reviewloom.cli import main

sys.exit(main())
