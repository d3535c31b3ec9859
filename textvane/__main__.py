"""Entry point for running jobs with ``python -m textvane`` or ``spark-submit``."""

from textvane.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
