import sys

from mktlens.cli import main

sys.exit(main())
