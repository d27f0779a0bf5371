"""Entry point for `python -m closecall` and for `spark-submit`."""

from closecall.cli import main

if __name__ == "__main__":
    main()
