"""Command-line entry point for the corpus jobs: `python -m reelyard.llm`."""

from reelyard.cli import jobs_of, main
from reelyard.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
