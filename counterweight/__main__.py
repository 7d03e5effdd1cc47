import sys

from counterweight.cli import main

sys.exit(main())
