"""Entry point for ``python -m kerbside``."""

import sys

from kerbside.cli import main

sys.exit(main())
