"""Entry point for ``python -m fleetfuel`` and ``spark-submit``."""

import sys

from fleetfuel.cli import main

sys.exit(main())
