"""Command-line interface: `python -m duebook <query> --data <folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from duebook.catalog import QUERIES, Query
from duebook.period import GRACE_DAYS, ReportPeriod, end_of_month_before
from duebook.session import build_session
from duebook.sources import SourceError
from duebook.streaming import Pace

_MAX_DISPLAY_ROWS = 20


def build_parser(queries: Mapping[str, Query] = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, exposing only the options it accepts."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Run a query or job by name."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_query_options(subparser, query)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    params = inspect.signature(query).parameters
    add_arg = parser.add_argument
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    add_arg(
        "--data",
        required=True,
        help="the source tables: a folder, or catalog:<database>",
    )
    add_arg(
        "--save",
        help="a new folder for the whole result; otherwise its first rows are shown",
    )
    if "period" in params or "run_date" in params:
        add_arg(
            "--run-date",
            **date_kwargs,
            required=True,
            help="any day of the month after the report's",
        )
    if "period" in params:
        add_arg(
            "--grace-days",
            type=int,
            default=GRACE_DAYS,
            help="the length of the grace window",
        )
    if "output_dir" in params:
        add_arg(
            "--output-dir", required=True, help="the folder below which tables are kept"
        )
    if "months" in params:
        add_arg(
            "--months",
            **date_kwargs,
            nargs="+",
            help="the month ends to replace; by default all",
        )
    if "through" in params:
        add_arg(
            "--through",
            **date_kwargs,
            help="the last date to apply; by default the day before the run",
        )
    if "model_dir" in params:
        add_arg(
            "--model-dir", help="a saved model to use; by default a new one is trained"
        )
    if "database" in params:
        add_arg(
            "--database",
            required=True,
            help="the database of the catalog to publish in",
        )
    if "view" in params:
        add_arg(
            "--view",
            help="a name in the catalog under which to show the table's current rows",
        )
    if "pace" in params:
        add_arg("--files-per-batch", type=int, help="the most input files in one batch")
        add_arg(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )


def _build_query_kwargs(query: Query, args: argparse.Namespace) -> dict[str, Any]:
    """Build the query's keyword arguments from the parsed command-line arguments."""
    params = inspect.signature(query).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in params}
    if "period" in params:
        month_end = end_of_month_before(args.run_date)
        kwargs["period"] = ReportPeriod(month_end, args.grace_days)
    if "through" in params and args.through is None:
        kwargs["through"] = args.run_date - timedelta(days=1)
    if "pace" in params:
        kwargs["pace"] = Pace(args.files_per_batch, args.poll_seconds)
    return kwargs


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] = QUERIES
) -> None:
    """Run the named query, and save or show its result."""
    parser = build_parser(queries)
    args = parser.parse_args(argv)
    query = queries[args.query]
    try:
        kwargs = _build_query_kwargs(query, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        result = query(build_session(), args.data, **kwargs)
    except SourceError as error:
        raise SystemExit(f"{args.query}: {error}") from error
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS)
