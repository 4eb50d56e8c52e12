"""Command-line interface. A scheduler needs only ``tallyhouse run`` and its exit status."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import GROUPS, JOBS, TABLES
from tallyhouse.model import COLLECTIONS, MonthRange
from tallyhouse.plans.delivery import deliver_warehouse
from tallyhouse.plans.loader import Loader
from tallyhouse.plans.maintenance import extend_warehouse
from tallyhouse.plans.marts import get_available_marts
from tallyhouse.plans.progress import get_last_scan
from tallyhouse.plans.refresher import Refresher
from tallyhouse.quality.integrity import find_integrity_errors
from tallyhouse.session import build_session, map_concurrently
from tallyhouse.settings import CONFIG_PREFIX, Settings
from tallyhouse.storage.database import Database
from tallyhouse.storage.parquet import write_parquet
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


class _ErrorCollector(logging.Handler):
    """Collects logged errors that did not stop the job, such as aborted loads."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.messages: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        self.messages.append(record.getMessage())


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tallyhouse")
    error_collector = _ErrorCollector()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_collector)
    try:
        options.command(options)
    finally:
        logger.removeHandler(error_collector)
    if error_collector.messages:
        raise SystemExit("\n".join(error_collector.messages))


def list_jobs(_: Namespace) -> None:
    """List the jobs."""
    for group, jobs in GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:32} {_get_doc_summary(job)}")


def run_job(options: Namespace) -> None:
    """Run a job, and show or store its result."""
    job = JOBS[options.job]
    target_kwargs = {"target": options.target} if options.target else {}
    if target_kwargs and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} takes no --target; store its result with --output"
        )
    spark = _create_session(options)
    source = options.source or Settings(spark).scans
    if not source:
        raise SystemExit("name the source with --source or the setting scans")
    _write_or_show(job(spark, source, **target_kwargs), options)


def run_sql(options: Namespace) -> None:
    """Query the published tables, as dds_users, mart_user_activity_daily, quarantine_users etc."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    for collection in COLLECTIONS:
        if warehouse.has(collection.table):
            quarantined_df = Loader(warehouse, collection).quarantined()
            quarantined_df.createOrReplaceTempView(f"quarantine_{collection.name}")
    _write_or_show(warehouse.spark.sql(options.statement), options)


def show_status(options: Namespace) -> None:
    """Show each table's published version. No data is read."""
    row_format = "{:30} {:>7} {:>15} {:>10}  {}"
    print(row_format.format("table", "version", "rows", "partitions", "last scan"))
    for table in _get_existing_tables(options):
        version = table.version()
        stats = (
            version.number,
            version.rows,
            len(version.partitions),
            get_last_scan(version) or "-",
        )
        print(row_format.format(table.spec.name, *stats))


def refresh_marts(options: Namespace) -> None:
    """Refresh both marts using only the warehouse tables."""
    warehouse = _open_warehouse(options)
    refresh = Refresher.rebuild if options.rebuild else Refresher.upsert
    map_concurrently(
        warehouse.spark,
        refresh,
        [Refresher(warehouse, mart) for mart in get_available_marts(warehouse)],
    )


def add_months(options: Namespace) -> None:
    """Extend the tables' month range and replay quarantined documents that are now in range."""
    extend_warehouse(_open_warehouse(options), options.months)


def verify_tables(options: Namespace) -> None:
    """Validate stored rows against each table's key, required columns and month range."""
    errors = [
        f"{t.spec.name}: {error}"
        for t in _get_existing_tables(options)
        for error in find_integrity_errors(t)
    ]
    if errors:
        raise SystemExit("\n".join(errors))
    print("all tables are sound")


def deliver_tables(options: Namespace) -> None:
    """Upsert the tables and marts into the database configured by the database.* settings."""
    warehouse = _open_warehouse(options)
    if "url" not in Settings(warehouse.spark).database_options:
        raise SystemExit("name the database with --set database.url=jdbc:...")
    deliver_warehouse(warehouse, Database.from_settings(warehouse.spark))


def list_unreferenced(options: Namespace) -> None:
    """List superseded and orphaned directories that are past their retention period."""
    for table in _get_existing_tables(options):
        for path in table.unreferenced(options.keep, Settings(table.spark).retention):
            print(path)


def _build_parser() -> ArgumentParser:
    session_parser = ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a setting such as months=2024-01..2024-12, or any spark.* property",
    )
    warehouse_parser = ArgumentParser(add_help=False, parents=[session_parser])
    warehouse_parser.add_argument("warehouse", help="the warehouse's folder")
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = ArgumentParser("tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_jobs)
    run_parser = add_command("run", run_job, session_parser, output_parser)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see 'tallyhouse list'"
    )
    run_parser.add_argument("--source", help="the scans, or a warehouse to report on")
    run_parser.add_argument(
        "--target", help="where a job that writes does so, usually the warehouse"
    )
    add_command("sql", run_sql, warehouse_parser, output_parser).add_argument(
        "statement"
    )
    add_command("status", show_status, warehouse_parser)
    refresh_parser = add_command("refresh", refresh_marts, warehouse_parser)
    refresh_parser.add_argument(
        "--rebuild", action="store_true", help="also drop the emptied groups"
    )
    add_months_parser = add_command("add-months", add_months, warehouse_parser)
    add_months_parser.add_argument(
        "months", type=MonthRange.parse, help="such as 2024-05..2024-12"
    )
    add_command("verify", verify_tables, warehouse_parser)
    add_command("deliver", deliver_tables, warehouse_parser)
    unreferenced_parser = add_command(
        "unreferenced", list_unreferenced, warehouse_parser
    )
    unreferenced_parser.add_argument(
        "--keep", type=int, default=3, help="how many versions stay readable"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name if name.startswith("spark.") else CONFIG_PREFIX + name, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.set))


def _open_warehouse(options: Namespace) -> Warehouse:
    warehouse = Warehouse(_create_session(options), options.warehouse)
    if not any(map(warehouse.has, TABLES)):
        raise SystemExit(f"there is no warehouse at {options.warehouse}")
    return warehouse


def _get_existing_tables(options: Namespace) -> list[Table]:
    warehouse = _open_warehouse(options)
    return [warehouse.table(spec) for spec in TABLES if warehouse.has(spec)]


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_parquet(df, options.output)
    else:
        df.show(options.show, truncate=60)
