"""Command-line entry point: `python -m duebook.llm <query> --data <folder> [options]`."""

from duebook.catalog import discover_queries
from duebook.cli import main
from duebook.llm import queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
