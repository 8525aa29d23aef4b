"""``python -m ledgerline <job> ...`` runs one job; see ``ledgerline.cli``."""

import sys

from ledgerline.cli import main

sys.exit(main())
