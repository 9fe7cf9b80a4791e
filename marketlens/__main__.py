"""``python -m marketlens``: see :mod:`marketlens.cli`."""

import sys

from marketlens.cli import main

sys.exit(main())
