"""Entry point for ``python -m marginpost`` and ``spark-submit``."""

import sys

from marginpost.cli import main

sys.exit(main())
