"""CLI entry point: ``python -m signupsieve.llm <job> --source <folder> [--output <folder>]``."""

from signupsieve.cli import main
from signupsieve.jobs import discover_jobs
from signupsieve.llm import queries

main(jobs=discover_jobs(queries))
