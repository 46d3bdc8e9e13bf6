"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tillwise.jobs import discover_jobs
from tillwise.session import build_session
from tillwise.sources.csv_files import export_csv, import_dumps
from tillwise.sources.tables import SourceError
from tillwise.sources.transfer import import_sources


def _optional_date(text: str) -> date | None:
    return None if text == "none" else date.fromisoformat(text)


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_OPTION_TYPES = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "str | None": {},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": _optional_date},
    "Iterable[str]": {"nargs": "+"},
    "Sequence[int] | None": {"nargs": "+", "type": int},
    "Mapping[str, object] | None": {"type": json.loads, "metavar": "JSON"},
}


def _add_command(subparsers: Any, job: Callable[..., DataFrame]) -> None:
    """Add a job's subcommand. Required parameters become positional arguments, others options."""
    docstring = inspect.getdoc(job)
    summary = docstring.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(job.__name__, help=summary, description=docstring)
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            subparser.add_argument(flag, default=parameter.default, **option_kwargs)
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument("--csv", metavar="FOLDER", help="likewise, as CSV files")
    output_group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or print rows"
    )


def build_parser(jobs: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs``, defaulting to the shop jobs."""
    parser = argparse.ArgumentParser(prog="tillwise", description="Analytics on Spark.")
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or [import_sources, import_dumps, *discover_jobs().values()]:
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, parquet_dir, csv_dir, num_rows = (
        options.pop(key) for key in ("job", "parquet", "csv", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)

    settings = dict(setting.split("=", 1) for setting in options.pop("conf") or [])
    try:
        result = job(build_session(settings=settings), **options)
    except SourceError as error:
        raise SystemExit(f"tillwise: {error}") from error
    if parquet_dir:
        result.write.parquet(parquet_dir)
    elif csv_dir:
        export_csv(result, csv_dir)
    else:
        result.show(num_rows, truncate=False)
