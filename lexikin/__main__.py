"""Entry point for ``python -m lexikin`` and for ``spark-submit``."""

import sys

from lexikin.cli import main

sys.exit(main())
