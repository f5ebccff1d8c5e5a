import sys

from leeway.cli import main

sys.exit(main())
