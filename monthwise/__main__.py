"""Entry point for `python -m monthwise` and `spark-submit`."""

import sys

from monthwise.cli import main

sys.exit(main())
