import sys

from tierhouse.cli import main

sys.exit(main())
