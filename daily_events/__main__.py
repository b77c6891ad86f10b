"""Run the daily job from the command line; see ``daily_events.cli``."""

import sys

from daily_events.cli import main

sys.exit(main())
