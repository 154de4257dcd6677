"""CLI entry point. Run with `python -m odograph`, or pass this file to `spark-submit`."""

import sys

from odograph.cli import main

sys.exit(main())
