"""Run a job with `python -m reelyard`, or by passing this file to spark-submit."""

from reelyard.cli import main

if __name__ == "__main__":
    main()
