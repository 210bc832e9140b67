"""``python -m sharelens``: run the feature job (see ``sharelens.cli``)."""

import sys

from sharelens.cli import main

sys.exit(main())
