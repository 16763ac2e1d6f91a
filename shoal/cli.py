"""Command-line interface: `python -m shoal <job> --input <folder> --output <location>`.

Every job in `shoal.plans` is a subcommand, and the job's keyword arguments are its options.
"""

import argparse
import inspect
import logging
import os
import sys
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shoal.errors import ConvergenceError
from shoal.plans import (
    buyers,
    decisions,
    extracts,
    history,
    live,
    models,
    products,
    refresh,
    sales,
    schedule,
    statements,
    suppliers,
    tuning,
    versions,
)
from shoal.session import build_session
from shoal.sources.database import Connection, DatabaseTables
from shoal.sources.store import Store
from shoal.sources.tables import ParquetTables, Tables, WarehouseTables

log = logging.getLogger("shoal")

_JOB_MODULES = (
    products,
    suppliers,
    buyers,
    statements,
    schedule,
    history,
    sales,
    decisions,
    refresh,
    versions,
    live,
    tuning,
    models,
    extracts,
)


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by subcommand name."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shoal", description="Segment sales data and find outliers, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="where the results are published"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="also print this many result rows",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "source":
                _add_source_options(subparser)
            elif parameter.name == "folder":
                subparser.add_argument(
                    "--input",
                    dest="folder",
                    required=True,
                    help="folder of the warehouse's files",
                )
            elif parameter.name not in ("spark", "output"):
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(build_session(), args)
    except (ValueError, OSError, AnalysisException, ConvergenceError) as error:
        print(f"shoal: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_params = inspect.signature(args.job).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in job_params}
    if "source" in job_params:
        kwargs["source"] = _open_source(spark, args)
    result = args.job(spark, **kwargs)
    store = Store(spark, args.output)
    if "output" not in job_params:
        store.commit({"result": result})
        result = store.read("result")
    for table in store.tables:
        log.info("%s: %s", table, ", ".join(store.paths(table)))
    if args.show:
        result.show(args.show, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    kwargs = (
        {"type": typing.get_args(arg_type)[0], "nargs": "+"}
        if typing.get_origin(arg_type)
        else {"type": arg_type}
    )
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder of Parquet extracts, named <table>.parquet"
    )
    source_group.add_argument(
        "--warehouse", help="folder of a star-schema warehouse's Parquet files"
    )
    source_group.add_argument("--jdbc-url", help="the order database")
    jdbc_group = parser.add_argument_group("with --jdbc-url")
    jdbc_group.add_argument("--jdbc-user")
    jdbc_group.add_argument(
        "--jdbc-password-env",
        metavar="NAME",
        help="environment variable that holds the password",
    )
    jdbc_group.add_argument(
        "--jdbc-ranges",
        type=int,
        default=8,
        help="parallel reads per table; default: 8",
    )
    jdbc_group.add_argument(
        "--jdbc-table",
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a table's name there",
    )


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.input:
        return ParquetTables(spark, args.input)
    if args.warehouse:
        return WarehouseTables(spark, args.warehouse)
    password_env = args.jdbc_password_env
    if password_env and password_env not in os.environ:
        raise ValueError(f"The environment variable {password_env} is not set")
    connection = Connection(
        args.jdbc_url,
        args.jdbc_user,
        os.environ[password_env] if password_env else None,
    )
    table_names = dict(pair.split("=", 1) for pair in args.jdbc_table)
    return DatabaseTables(spark, connection, table_names, args.jdbc_ranges)
