import sys

from tickermart.cli import main

sys.exit(main())
