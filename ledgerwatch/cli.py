"""Run one of the bank's data jobs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ledgerwatch.plans import stages
from ledgerwatch.plans.daily import (
    StageFailed,
    quarantine_of,
    reprocess_orphans,
    run_daily,
)
from ledgerwatch.plans.handover import (
    audit_folder,
    load_folder,
    read_batch,
    validate_folder,
)
from ledgerwatch.plans.integrity import DamagedWarehouse, check_integrity
from ledgerwatch.plans.sql_target import run_daily_sql
from ledgerwatch.plans.sync import retract_withdrawn, sync_database
from ledgerwatch.plans.upkeep import backfill_alerts
from ledgerwatch.plans.withdrawal import withdraw_delivery
from ledgerwatch.quality.reports import summary
from ledgerwatch.quality.validation import Options
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import SPECS_BY_NAME
from ledgerwatch.session import build_session
from ledgerwatch.sources import files
from ledgerwatch.sources.database import Database
from ledgerwatch.sources.datasets import read_staged, read_stored
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.inbox import InboxRunner
from ledgerwatch.synthetic.batch import Recipe

log = logging.getLogger(__name__)


def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a synthetic batch and write it as JSON."""
    config = Recipe.for_customers(args.customers, seed=args.seed, as_of=args.as_of)
    stages.run_generation(spark, config, args.output)


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a SQL database or from stored Parquet tables."""
    if args.source.startswith("jdbc:"):
        history = Database(spark, args.source).read()
    else:
        history = read_stored(spark, args.source)
    Warehouse.from_history(history, args.warehouse)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a batch, splitting it into clean tables and quarantined rows."""
    history = _open_warehouse(spark, args, may_be_new=True).read()
    options = Options(check_limits=not args.literal, literal=args.literal)
    validation = validate_folder(spark, args.batch, history, args.output, options)
    summary(validation, history).orderBy("table_name").show()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Apply the risk rules to a batch before it is loaded, and write it with its alerts."""
    history = _open_warehouse(spark, args, may_be_new=True).read()
    audit_folder(spark, args.batch, history, args.output, _policy(args), args.literal)


def load(spark: SparkSession, args: Namespace) -> None:
    """Append a clean batch and its alerts to the warehouse, enforcing its constraints."""
    load_folder(args.batch, _open_warehouse(spark, args, may_be_new=True), args.run_id)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Validate, audit and load a batch, or resume an interrupted run."""
    warehouse = _open_warehouse(spark, args, may_be_new=True)
    run_daily(
        read_batch(spark, args.batch), warehouse, args.run_id, _policy(args)
    ).show()


def daily_sql(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job with a SQL database as both the history source and the load target."""
    batch = read_batch(spark, args.batch)
    database = Database(spark, args.url)
    run_daily_sql(batch, database, args.run_id, args.output, _policy(args)).show()


def inbox(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on the complete JSON batch directories of each day marked as closed."""
    InboxRunner(
        args.inbox, _open_warehouse(spark, args, may_be_new=True), _policy(args)
    ).run()


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a batch that was loaded by mistake, and replay the subsequent batches."""
    staged_batches = read_staged(spark, args.deliveries)
    warehouse = _open_warehouse(spark, args)
    withdraw_delivery(staged_batches, warehouse, args.run_date, _policy(args))


def retry(spark: SparkSession, args: Namespace) -> None:
    """Rerun the daily job on quarantined orphan rows, in case their parent rows have arrived."""
    warehouse = _open_warehouse(spark, args)
    outcomes = reprocess_orphans(
        quarantine_of(warehouse), warehouse, args.run_id, _policy(args)
    )
    outcomes.groupBy("table_name", "verdict").count().orderBy(
        "table_name", "verdict"
    ).show(50)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that daily runs write to the warehouse and quarantine tables."""
    warehouse = _open_warehouse(spark, args)
    target_bytes = args.file_megabytes << 20
    log.info("Rewrote %s", warehouse.compact(target_bytes))
    log.info(
        "Rewrote %d rows of the quarantine",
        quarantine_of(warehouse).compact(target_bytes),
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse's unique keys, foreign keys, row counts and key index."""
    report = check_integrity(_open_warehouse(spark, args))
    report.orderBy("passed", "table_name", "kind", "field").show(50)
    if failed_count := report.filter("NOT passed").count():
        raise DamagedWarehouse(
            f"The warehouse at {args.warehouse} fails {failed_count} checks"
        )


def reindex(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the key index from the warehouse tables."""
    _open_warehouse(spark, args).keys().rebuild()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rerun the risk rules over the whole warehouse and backfill missing alerts."""
    warehouse = _open_warehouse(spark, args)
    log.info(
        "Added %d alerts",
        backfill_alerts(warehouse.read(), warehouse, _policy(args)).count(),
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard metrics."""
    stages.refresh_dashboard(_open_warehouse(spark, args).read(), args.output)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Sync missing rows to a SQL database that enforces unique and foreign key constraints."""
    warehouse = _open_warehouse(spark, args)
    database = Database(spark, args.url)
    if args.retract:
        log.info("Retracted %s", retract_withdrawn(warehouse, database, args.output))
    sync_database(warehouse, database, args.output).show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the whole warehouse, or the rows of a single run, to a SQL database unchanged."""
    warehouse = _open_warehouse(spark, args)
    tables = warehouse.appended_by(args.only_run) if args.only_run else warehouse.read()
    log.info("Exported %s", Database(spark, args.url).load(tables))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Print the result of a query over Customer, Device, Account and the other tables."""
    _open_warehouse(spark, args).name_tables()
    spark.sql(args.query).show(args.rows, truncate=False)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List data files that are no longer referenced. Run only while no job is writing."""
    warehouse = _open_warehouse(spark, args)
    for file in [*warehouse.unused_files(), *quarantine_of(warehouse).unused_files()]:
        print(file)


def show(spark: SparkSession, args: Namespace) -> None:
    """Preview the rows of a warehouse table."""
    _open_warehouse(spark, args).read()[args.table].show(args.rows, truncate=False)


_OPTIONS = {
    "batch": dict(
        required=True, help="folder of JSON files, staged tables or a stage's output"
    ),
    "warehouse": dict(required=True, help="folder of the warehouse"),
    "output": dict(required=True, help="folder to write to"),
    "run-id": dict(required=True, help="names the run; use the same one to restart it"),
    "inbox": dict(
        required=True, help="folder of delivered JSON folders and their markers"
    ),
    "deliveries": dict(
        required=True, help="folder of staged_<table>.parquet with all run dates"
    ),
    "run-date": dict(
        required=True, type=date.fromisoformat, help="the delivery to take back"
    ),
    "query": dict(required=True, help="a Spark SQL statement"),
    "file-megabytes": dict(type=int, default=128, help="the size of the files to make"),
    "only-run": dict(help="the id of the run to export"),
    "source": dict(required=True, help="JDBC URL, or folder of stored_<table>.parquet"),
    "url": dict(required=True, help="JDBC URL of the database"),
    "literal": dict(action="store_true", help="keep the conventions of past runs"),
    "retract": dict(
        action="store_true", help="first delete the rows of withdrawn deliveries"
    ),
    "high-value-limit": dict(type=int, default=Policy.high_value_limit, help="in VND"),
    "daily-limit": dict(type=int, default=Policy.daily_limit, help="in VND"),
    "customers": dict(type=int, default=10, help="the number of customer rows"),
    "seed": dict(
        type=int, default=Recipe.seed, help="the same seed gives the same rows"
    ),
    "as-of": dict(
        type=datetime.fromisoformat, default=Recipe.as_of, help="the latest time"
    ),
    "table": dict(required=True, choices=list(SPECS_BY_NAME)),
    "rows": dict(type=int, default=20),
}
_LIMIT_OPTIONS = ("high-value-limit", "daily-limit")
_COMMANDS = {
    generate: ("output", "customers", "seed", "as-of"),
    import_history: ("source", "warehouse"),
    validate: ("batch", "warehouse", "output", "literal"),
    audit: ("batch", "warehouse", "output", "literal", *_LIMIT_OPTIONS),
    load: ("batch", "warehouse", "run-id"),
    daily: ("batch", "warehouse", "run-id", *_LIMIT_OPTIONS),
    daily_sql: ("batch", "url", "output", "run-id", *_LIMIT_OPTIONS),
    inbox: ("inbox", "warehouse", *_LIMIT_OPTIONS),
    withdraw: ("deliveries", "warehouse", "run-date", *_LIMIT_OPTIONS),
    retry: ("warehouse", "run-id", *_LIMIT_OPTIONS),
    compact: ("warehouse", "file-megabytes"),
    verify: ("warehouse",),
    reindex: ("warehouse",),
    backfill: ("warehouse", *_LIMIT_OPTIONS),
    dashboard: ("warehouse", "output"),
    sync: ("warehouse", "url", "output", "retract"),
    export: ("warehouse", "url", "only-run"),
    sql: ("warehouse", "query", "rows"),
    unused: ("warehouse",),
    show: ("warehouse", "table", "rows"),
}
_JOB_EXCEPTIONS = (stages.ConstraintViolation, StageFailed, DamagedWarehouse)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if input is missing or the job fails, else 0."""
    parser = ArgumentParser(prog="ledgerwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerwatch").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except (FileNotFoundError, FileExistsError, *_JOB_EXCEPTIONS) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _open_warehouse(
    spark: SparkSession, args: Namespace, may_be_new: bool = False
) -> Warehouse:
    if not files.exists(spark, args.warehouse):
        if not may_be_new:
            raise FileNotFoundError(f"No warehouse at {args.warehouse}")
        log.warning("No warehouse at %s yet, so the history is empty", args.warehouse)
    return Warehouse(spark, args.warehouse)


def _policy(args: Namespace) -> Policy:
    return Policy(high_value_limit=args.high_value_limit, daily_limit=args.daily_limit)
