"""Command-line interface: ``python -m salescast run | load | job | jobs | issue | sql | compact``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from salescast.errors import MissingInputError, SalescastError
from salescast.operators.profiling import build_stage_report
from salescast.plans import (
    cleaning,
    forecast_run,
    intake,
    maintenance,
    modelling,
    names,
    patterns,
    planning,
    preparation,
    reports,
    scoring,
)
from salescast.session import build_session
from salescast.sources.tables import run_query
from salescast.sources.warehouse import Warehouse
from salescast.streaming import deliveries, feeds

_JOB_MODULES = (
    forecast_run,
    intake,
    cleaning,
    names,
    preparation,
    patterns,
    modelling,
    scoring,
    planning,
    reports,
    maintenance,
    feeds,
    deliveries,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salescast").setLevel(logging.INFO)
    try:
        result = args.action(build_session(args.master, dict(args.conf)), args)
        result.show(args.show, truncate=60)
    except (SalescastError, AnalysisException, SparkRuntimeException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = forecast_run.run_pipeline(
        spark, args.raw_csv, args.lookup_csv, args.out_dir, args.stages, args.resume
    )
    return run.summary()


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.name]
    options = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data_dir, **options)
    if args.out_dir:
        return Warehouse(spark, args.out_dir).save_table(result, f"{args.name}_result")
    return result


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return intake.load_csv_folder(spark, args.folder, args.out_dir, args.strict)


def _issue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return planning.monthly_forecast_cycle(
        spark, args.data_dir, args.out_dir, args.run_dates
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_query(
        spark, args.sql, Warehouse(spark, args.out_dir).tables_in(args.sql)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.out_dir)
    if not (compacted_tables := warehouse.compact()):
        raise MissingInputError(f"There is no merge table in {args.out_dir}")
    return build_stage_report(
        {name: warehouse.table(name) for name in compacted_tables}
    )


def _setting(text: str) -> tuple[str, str]:
    key, sep, value = text.partition("=")
    if not sep:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    common.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="salescast", description="Monthly sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser(
        "run", parents=[common], help="from two CSV inputs to forecasts"
    )
    run.add_argument("raw_csv", help="raw sales: a CSV file or a folder of them")
    run.add_argument(
        "lookup_csv", help="make translations: a CSV file or a folder of them"
    )
    run.add_argument("out_dir", help="folder for the tables and exports")
    stages = forecast_run.STAGES
    run.add_argument(
        "--stages", nargs="+", choices=stages, default=stages, help="run only these"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    run.set_defaults(action=_run)

    load = subparsers.add_parser(
        "load",
        parents=[common],
        help="load a folder of CSV exports and list its faults",
    )
    load.add_argument(
        "folder", help="CSV files, each in its own encoding, separator and column order"
    )
    load.add_argument("out_dir", help="folder for the loaded rows and the quarantine")
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail if any file or record cannot be loaded",
    )
    load.set_defaults(action=_load)

    job = subparsers.add_parser(
        "job", parents=[common], help="run one job on the Parquet tables"
    )
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the jobs command"
    )
    job.add_argument(
        "data_dir", help="folder of the input tables, each as <name>.parquet"
    )
    job.add_argument(
        "--out-dir", help="folder for the job's tables, exports and result"
    )
    job.set_defaults(action=_job)

    subparsers.add_parser("jobs", help="list the jobs")

    issue = subparsers.add_parser(
        "issue", parents=[common], help="issue and archive forecasts as of given days"
    )
    issue.add_argument("data_dir", help="folder of the input tables")
    issue.add_argument("out_dir", help="folder of the archive")
    issue.add_argument(
        "run_dates", nargs="*", type=date.fromisoformat, help="days as YYYY-MM-DD"
    )
    issue.set_defaults(action=_issue)

    sql = subparsers.add_parser(
        "sql", parents=[common], help="query the tables of an output folder"
    )
    sql.add_argument("out_dir")
    sql.add_argument("sql")
    sql.set_defaults(action=_sql)

    compact = subparsers.add_parser(
        "compact",
        parents=[common],
        help="fold the batches of each merge table into one",
    )
    compact.add_argument("out_dir")
    compact.set_defaults(action=_compact)
    return parser
