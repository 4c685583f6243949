import sys

from loginlens.cli import main

sys.exit(main())
