"""Entry point for running jobs with `python -m tillworks` or by passing this file to spark-submit."""

from tillworks.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
