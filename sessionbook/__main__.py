"""Entry point for ``python -m sessionbook`` and for ``spark-submit``."""

import sys

from sessionbook.cli import main

sys.exit(main())
