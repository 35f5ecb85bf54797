"""Entry point for ``python -m tradelake`` and ``spark-submit tradelake/__main__.py``."""

import sys

from tradelake.cli import main

sys.exit(main())
