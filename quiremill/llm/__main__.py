"""Command-line entry point for the corpus jobs: `python -m quiremill.llm JOB --data-dir DIR [--result DIR]`."""

from quiremill import cli
from quiremill.llm import queries

cli.main(offered=cli.discover_jobs(queries))
