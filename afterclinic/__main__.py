"""Entry point for `python -m afterclinic` and `spark-submit afterclinic/__main__.py`."""

import sys

from afterclinic.cli import main

if __name__ == "__main__":
    sys.exit(main())
