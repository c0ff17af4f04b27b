import sys

from creaseline.cli import main

sys.exit(main())
