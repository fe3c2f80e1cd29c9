import sys

from cinelake.cli import main

sys.exit(main())
