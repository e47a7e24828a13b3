import sys

from regatlas.cli import main

sys.exit(main())
