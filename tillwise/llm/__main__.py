"""Command-line entry point for the corpus queries: ``python -m tillwise.llm --help``."""

from tillwise.cli import main
from tillwise.jobs import get_module_jobs
from tillwise.llm import queries

if __name__ == "__main__":
    main(jobs=list(get_module_jobs(queries).values()))
