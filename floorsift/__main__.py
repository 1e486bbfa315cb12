import sys

from floorsift.cli import main

sys.exit(main())
