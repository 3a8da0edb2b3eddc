import sys

from panelcast.cli import main

sys.exit(main())
