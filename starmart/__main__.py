"""CLI entry point for ``python -m starmart``."""

import sys

from starmart.cli import main

sys.exit(main())
