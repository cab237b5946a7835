"""``python -m tessera <job> --tables DIR ...`` runs one job; see ``tessera.cli``."""

import sys

from tessera.cli import main

sys.exit(main())
