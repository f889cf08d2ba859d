import sys

from tarmac.cli import main

sys.exit(main())
