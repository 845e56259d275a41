"""Entry point for `python -m newsflow` and for `spark-submit`."""

from newsflow.cli import main

main()
