import sys

from orderwake.cli import main

sys.exit(main())
