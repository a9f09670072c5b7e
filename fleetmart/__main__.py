"""Entry point for `python -m fleetmart` and spark-submit."""

import sys

from fleetmart.cli import main

sys.exit(main())
