"""Run one job from the command line. A job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from stayledger.jobs import JOBS
from stayledger.session import build_session
from stayledger.sources.scratch import new_scratch_path


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayledger", description="Runs one data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("input_dir", help="the folder with the tables and feeds")
        subparser.add_argument(
            "--output", help="a new folder for the result; else a few rows print"
        )
        hints = typing.get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_parser_for(hints[param.name]),
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    spark = build_session()
    # Without a table, the truncate job only does trial runs and persists no database.
    if options.get("database_dir", "") is None and options.get("table", "") is not None:
        options["database_dir"] = new_scratch_path(spark, "database")
        print(
            f"No --database-dir given; writing to {options['database_dir']}",
            file=sys.stderr,
        )
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _parser_for(hint: type) -> Callable[[str], object]:
    value_type = next(
        (arg for arg in typing.get_args(hint) if arg is not type(None)), hint
    )
    return value_type.fromisoformat if issubclass(value_type, date) else value_type
