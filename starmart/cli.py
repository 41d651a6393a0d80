"""Build, maintain and query a sales warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import jobs
from starmart.functions.date_spellings import DATE_PARSERS
from starmart.incremental.star_load import load_deliveries, require_no_orphans
from starmart.plans.staging import normalize_dates
from starmart.plans.star import TABLE_KEYS
from starmart.session import get_or_create_session
from starmart.storage.retention import find_unreferenced_files
from starmart.warehouse.approval import PUBLISHED, refresh_if_approved
from starmart.warehouse.build import build_warehouse
from starmart.warehouse.export import export_months
from starmart.warehouse.store import Warehouse
from starmart.warehouse.validation import validate, get_validation_results

_MAX_DISPLAY_ROWS = 50
_JOB_PATH_OPTIONS = {
    "output": "keep the job's tables there; without it they are gone when the command ends",
    "warehouse": "check this warehouse rather than one loaded from the data folder",
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def _output_result(result: DataFrame, save_as: str | None = None) -> int:
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _show_validation(warehouse: Warehouse, summary: DataFrame) -> int:
    """Print each check's result and return exit status 1 if any check failed to run."""
    results = get_validation_results(warehouse)
    checks = summary.collect()
    for check in checks:
        print(
            f"{check.check_no}. {check.check_name}: {check.error_text or check.status}"
        )
        if check.check_name in results:
            _output_result(results.read(check.check_name))
    return int(any(check.error_text for check in checks))


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and validate a warehouse from a landing area, or from one workbook or CSV file."""
    build = build_warehouse(
        spark, args.source, args.warehouse, args.day_first, args.spellings
    )
    return _show_validation(build.warehouse, build.validation)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild and validate a warehouse from a Parquet table of raw lines."""
    raw = normalize_dates(
        spark.read.parquet(args.lines), args.spellings, args.day_first
    )
    warehouse = Warehouse(spark, args.warehouse)
    options = {"day_first": args.day_first, "load_id": args.load_id}
    if not args.audited:
        warehouse.refresh(raw, **options)
    elif refresh_if_approved(warehouse, raw, **options) != PUBLISHED:
        return 1
    return _validate(spark, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the new batches of a Parquet feed into a warehouse, keeping its keys."""
    warehouse = Warehouse(spark, args.warehouse)
    load_deliveries(warehouse, spark.read.parquet(args.feed))
    require_no_orphans(warehouse)
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the standard checks and reports on a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    return _show_validation(warehouse, validate(warehouse))


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer SQL over the five tables of a warehouse."""
    return _output_result(Warehouse(spark, args.warehouse).sql(args.text), args.save_as)


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export a warehouse as flat monthly CSV files."""
    export_months(Warehouse(spark, args.warehouse).star(), args.folder)
    return 0


def _list_unused_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the size and path of each data file that the newest loads of a warehouse do not use."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    for path, size in find_unreferenced_files(
        snapshot, list(TABLE_KEYS), args.keep
    ).items():
        print(f"{size}\t{snapshot.path}/{path}")
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of source tables."""
    paths = {
        name: path for name, path in vars(args).items() if name in _JOB_PATH_OPTIONS
    }
    return _output_result(jobs()[args.job](spark, args.data_dir, **paths), args.save_as)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    build = add_command("build", _build, "source", "warehouse")
    refresh = add_command("refresh", _refresh, "lines", "warehouse")
    for subparser in (build, refresh):
        subparser.add_argument(
            "--day-first", action="store_true", help="slashed dates are day/month/year"
        )
        subparser.add_argument(
            "--spellings",
            nargs="+",
            choices=DATE_PARSERS,
            default=(),
            help="further date spellings",
        )
    refresh.add_argument(
        "--audited",
        action="store_true",
        help="hold back a load that is broken or has lost rows",
    )
    refresh.add_argument(
        "--load-id", help="name of this input; repeat it to resume a stopped refresh"
    )
    add_command("load", _load, "feed", "warehouse")
    add_command("validate", _validate, "warehouse")
    add_command("unused", _list_unused_files, "warehouse").add_argument(
        "--keep", type=int, default=2, help="how many loads to keep"
    )
    add_command("export", _export, "warehouse", "folder")

    result_parsers = [add_command("sql", _sql, "warehouse", "text")]
    job_parsers = add_command("run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in jobs().items():
        result_parsers.append(
            job_parsers.add_parser(
                name, help=job.__doc__.splitlines()[0].replace("%", "%%")
            )
        )
        result_parsers[-1].add_argument("data_dir")
        for option in _JOB_PATH_OPTIONS.keys() & inspect.signature(job).parameters:
            result_parsers[-1].add_argument(
                f"--{option}", metavar="PATH", help=_JOB_PATH_OPTIONS[option]
            )
    for subparser in result_parsers:
        subparser.add_argument(
            "--save-as",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    return args.command(get_or_create_session(args.master), args)
