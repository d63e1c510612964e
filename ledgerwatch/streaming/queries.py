"""The streaming jobs, exposed as queries over a dataset folder.

Each query replays its tables through a landing folder in scratch space. The job is stopped after
every micro-batch and restarted from its checkpoint, as it would be when run on a schedule.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date

from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.sources.datasets import (
    read_dataset,
    read_inbox,
    read_staged,
    read_stored,
)
from ledgerwatch.sources.scratch import new_scratch_path, snapshot
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.alerts import DailyLimitAlerts, TransactionAlerts
from ledgerwatch.streaming.feeds import (
    process_available,
    split_into_micro_batches,
    replay,
)
from ledgerwatch.streaming.inbox import InboxRunner
from ledgerwatch.streaming.ingest import (
    DailyDeliveryRunner,
    FileIngest,
    TransactionDeduplicator,
)
from ledgerwatch.streaming.landing import build_arrivals, write_inbox, with_inbox_paths
from ledgerwatch.streaming.monitors import (
    HourlySuccessRates,
    LiveTimeline,
    RecentLogins,
)


def stream_dedup_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first row for each transaction id that is not already stored."""
    batch, history = read_dataset(spark, sf_dir)
    job = TransactionDeduplicator(
        history["transactions"], new_scratch_path(spark, "unique")
    )
    replay(job.run, batch["transactions"])
    return job.accepted.read().selectExpr(
        "transaction_id", "* EXCEPT (transaction_id, run_date)"
    )


def stream_transaction_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the high-value and unverified-device alerts raised as transactions arrive."""
    batch, history = read_dataset(spark, sf_dir)
    job = TransactionAlerts(batch, history, new_scratch_path(spark, "alerts"))
    replay(job.run, batch["transactions"])
    return job.read()


def stream_daily_limit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily-limit alerts from running totals persisted across micro-batches and restarts."""
    batch, history = read_dataset(spark, sf_dir)
    job = DailyLimitAlerts(batch, history, new_scratch_path(spark, "limits"))
    replay(job.run, batch["transactions"])
    alerts = job.alerts.read()
    return alerts.select(
        "seq", "transaction_id", "customer_id", "txn_date", "daily_total"
    )


def stream_daily_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the combined daily timeline of stored and streamed transactions."""
    batch, history = read_dataset(spark, sf_dir)
    job = LiveTimeline(history["transactions"], new_scratch_path(spark, "timeline"))
    replay(job.run, batch["transactions"])
    return job.table.read()


def stream_auth_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the login success rate per hour and method, updated as attempts arrive."""
    job = HourlySuccessRates(spark, new_scratch_path(spark, "rates"))
    replay(job.run, read_staged(spark, sf_dir)["auth_logs"])
    return job.table.read()


def stream_transaction_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each transaction's device had a successful login in the prior 15 minutes."""
    batch = read_staged(spark, sf_dir)
    job = RecentLogins(spark, new_scratch_path(spark, "logins"))
    replay(job.run, batch["transactions"], batch["auth_logs"])
    job.settle()
    return job.read()


def stream_inbox_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landed JSON file with the number of rows it added to the staging tables."""
    job = FileIngest(spark, new_scratch_path(spark, "staging"))
    replay(job.run, read_inbox(spark, sf_dir), order="file_id")
    return job.report()


def stream_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the report of each daily delivery, processed against all previously loaded data."""
    return _run_daily_deliveries(spark, sf_dir).report()


def stream_inbox_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome of each object in the delivered JSON folders, ingested in daily batches."""
    files_df = with_inbox_paths(read_inbox(spark, sf_dir))
    inbox = new_scratch_path(spark, "inbox")
    warehouse = Warehouse.from_history(
        read_stored(spark, sf_dir), new_scratch_path(spark, "warehouse")
    )
    job = InboxRunner(inbox, warehouse)
    checkpoint = new_scratch_path(spark, "landed")

    def land_and_run(stream_df: DataFrame) -> None:
        process_available(
            stream_df,
            lambda batch_df, batch_id: write_inbox(batch_df, inbox),
            checkpoint,
        )
        job.run()

    epoch_seconds = expr("bigint(landed_at - TIMESTAMP_NTZ '1970-01-01')")
    arrivals = snapshot(build_arrivals(files_df).withColumn("moment", epoch_seconds))
    replay(land_and_run, arrivals, order="moment", count=2)
    lineage = files_df.select("path", "file_id", "folder_id")
    outcomes = lookup_join(job.objects(), lineage, ["path"], "inner")
    leading_cols = ["file_id", "position", "folder_id"]
    return outcomes.select(
        *leading_cols, *outcomes.drop("path", "folder", *leading_cols).columns
    )


def _run_daily_deliveries(spark: SparkSession, dataset_dir: str) -> DailyDeliveryRunner:
    batch, history = read_dataset(spark, dataset_dir)
    warehouse = Warehouse.from_history(history, new_scratch_path(spark, "warehouse"))
    job = DailyDeliveryRunner(warehouse, new_scratch_path(spark, "deliveries"))
    job.land(batch)
    dates = snapshot(
        union_all(df.select("run_date") for df in batch.values()).distinct()
    )
    for announcements in split_into_micro_batches(
        dates.withColumn("day", unix_date("run_date")), "day", 2
    ):
        job.announcements.land(announcements.drop("day"))
        job.run()
    return job
