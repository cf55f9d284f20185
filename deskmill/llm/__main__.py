"""Command-line entry point for the corpus jobs: ``python -m deskmill.llm``."""

from deskmill import cli
from deskmill.llm import queries

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(queries))
