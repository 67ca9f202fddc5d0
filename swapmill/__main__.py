import sys

from swapmill.cli import main

sys.exit(main())
