import sys

from dealhouse.cli import main

sys.exit(main())
