import sys

from mendline.cli import main

sys.exit(main())
