"""Entry point for ``python -m shoptrail`` and ``spark-submit``."""

import sys

from shoptrail.cli import main

sys.exit(main())
