"""Entry point for ``python -m pollhouse`` and ``spark-submit``."""

import sys

from pollhouse.cli import main

sys.exit(main())
