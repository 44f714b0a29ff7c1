"""Run a job with `python -m spokework`, or by passing this file to `spark-submit`."""

from spokework.cli import main

if __name__ == "__main__":
    main()
