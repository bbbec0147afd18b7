"""CLI entry point for the corpus jobs: ``python -m wattlake.llm JOB DATA_DIR [options]``."""

from wattlake.cli import main
from wattlake.jobs import discover_jobs
from wattlake.llm import jobs

if __name__ == "__main__":
    main(commands=discover_jobs([jobs], "data_dir"))
