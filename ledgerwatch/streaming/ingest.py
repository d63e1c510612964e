"""Exactly-once streaming ingestion of transactions, JSON files and daily deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerwatch.operators.joins import union_all
from ledgerwatch.operators.sieve import KeyBloomFilter, bloom_key_sql
from ledgerwatch.plans.daily import reports_of, run_daily
from ledgerwatch.plans.withdrawal import (
    delivery_of,
    withdraw_delivery,
    withdrawn_deliveries,
)
from ledgerwatch.quality.quarantine import QUARANTINE_SCHEMA, build_table_quarantine
from ledgerwatch.quality.validation import validate_table
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import STAGED_SPECS, TRANSACTIONS, Tables
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.datasets import read_staged
from ledgerwatch.sources.json_rows import parse_files, with_record_count
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import RunTable
from ledgerwatch.sources.warehouse import Warehouse
from ledgerwatch.streaming.feeds import (
    ParquetFeed,
    process_available,
    write_micro_batch,
)

_ID_KEY = bloom_key_sql("transaction", "transaction_id")
_ID_RANGE_EXPRS = ["min(transaction_id)", "max(transaction_id)"]


class TransactionDeduplicator:
    """Deduplicates a stream by transaction id, no matter how late a duplicate arrives.

    The accepted table serves as the deduplication state, so no watermark is needed to evict ids.
    Files outside a micro-batch's id range are skipped, and a Bloom filter limits the shuffle to
    candidate duplicates. Micro-batches must arrive in `seq` order.
    """

    def __init__(self, history: DataFrame, path: str):
        spark = history.sparkSession
        partition_cols = ["run_date"]
        self.accepted = RunTable(
            spark, f"{path}/accepted", TRANSACTIONS.staged_schema, partition_cols
        )
        self.quarantine = RunTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, partition_cols
        )
        self._stored = history
        self._checkpoint = f"{path}/checkpoint"

    def run(self, transactions: DataFrame) -> None:
        process_available(transactions, self.take, self._checkpoint)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_dfs = [self._stored, self.accepted.read(without_run=batch_id)]
        seen_ids = union_all(df.select("transaction_id") for df in prior_dfs)
        min_id, max_id = (
            batch_df.filter("transaction_id != 0").selectExpr(*_ID_RANGE_EXPRS).first()
        )
        ids_in_range = seen_ids.filter(col("transaction_id").between(min_id, max_id))
        seen_ids = KeyBloomFilter(batch_df.selectExpr(_ID_KEY)).passing(
            ids_in_range, _ID_KEY
        )
        spec = TRANSACTIONS.without_references()
        validated = snapshot(
            validate_table(spec, batch_df, parents={}, history={spec.name: seen_ids})
        )
        rejected = build_table_quarantine(TRANSACTIONS, validated, "seq")
        write_micro_batch(
            batch_id,
            (
                self.accepted,
                validated.filter("verdict = 'CLEAN'").select(*batch_df.columns),
            ),
            (
                self.quarantine,
                rejected.withColumn("table_name", lit(TRANSACTIONS.name)),
            ),
        )


class FileIngest:
    """Parses JSON files into typed staging rows as they land.

    `files` lists every processed file and retains the content of unreadable ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        lineage_schema = "file_id bigint, folder_id bigint"
        self.staging = {
            spec: RunTable(
                spark,
                f"{path}/{spec.name}",
                f"{lineage_schema}, position bigint, {spec.stored_schema}, unfit_fields array<string>",
            )
            for spec in STAGED_SPECS
        }
        self.files = RunTable(
            spark,
            f"{path}/files",
            f"{lineage_schema}, table_name string, status string, content string",
        )
        self._checkpoint = f"{path}/checkpoint"

    def run(self, inbox: DataFrame) -> None:
        expected = inbox.filter(
            col("file_name").isin([spec.file_name for spec in STAGED_SPECS])
        )
        process_available(expected, self.take, self._checkpoint)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        lineage_cols = ["file_id", "folder_id"]
        manifest = with_record_count(batch_df).selectExpr(
            *lineage_cols,
            "substring_index(file_name, '.', 1) AS table_name",
            "if(record_count IS NULL, 'UNREADABLE', 'INGESTED') AS status",
            "if(record_count IS NULL, content, NULL) AS content",
        )
        writes = [
            (table, parse_files(batch_df, spec, lineage_cols))
            for spec, table in self.staging.items()
        ]
        write_micro_batch(batch_id, *writes, (self.files, manifest))

    def report(self) -> DataFrame:
        """Return each processed file with its row count in the staging tables."""
        staged = union_all(
            table.read().select("file_id") for table in self.staging.values()
        )
        counts = staged.groupBy("file_id").agg(count("*").alias("staged_rows"))
        report = self.files.read().drop("content").join(counts, "file_id", "left")
        return report.fillna({"staged_rows": 0})


class DailyDeliveryRunner:
    """Runs the daily job on each delivery, oldest first, once it is announced as complete.

    A delivery spans five tables, so the stream carries only the announcements. Each delivery's
    `run_date` is its run id, which makes replays idempotent.
    """

    def __init__(self, warehouse: Warehouse, path: str, policy: Policy = Policy()):
        self.announcements = ParquetFeed(
            warehouse.spark, f"{path}/complete", "run_date date"
        )
        self.warehouse = warehouse
        self._path = path
        self._policy = policy

    def land(self, batch: Tables) -> None:
        """Append staged rows to their `run_date` partitions without announcing the deliveries."""

        def land_table(name: str) -> None:
            writer = batch[name].write.mode("append").partitionBy("run_date")
            writer.parquet(f"{self._path}/staged_{name}.parquet")

        run_concurrently(self.warehouse.spark, land_table, batch)

    def run(self) -> None:
        process_available(
            self.announcements.stream(), self.take, f"{self._path}/checkpoint"
        )

    def take(self, announcements: DataFrame, batch_id: int) -> None:
        withdrawn_dates = withdrawn_deliveries(self.warehouse)
        # An interrupted withdrawal leaves runs missing from the history, so complete it first.
        for run_date in withdrawn_dates:
            self.withdraw(run_date)
        staged = read_staged(self.warehouse.spark, self._path)
        for (run_date,) in sorted(announcements.distinct().collect()):
            if run_date not in withdrawn_dates:
                batch = delivery_of(staged, run_date)
                run_daily(batch, self.warehouse, run_date.isoformat(), self._policy)

    def withdraw(self, run_date: date) -> None:
        """Roll back a delivery and restate later ones. Announcing it again does not reload it."""
        staged = read_staged(self.warehouse.spark, self._path)
        withdraw_delivery(staged, self.warehouse, run_date, self._policy)

    def report(self) -> DataFrame:
        """Return the reports of all deliveries processed so far, by `run_date`."""
        reports = reports_of(self.warehouse).read_with_run()
        dated_reports = reports.selectExpr("try_cast(run AS date) AS run_date", "*")
        return dated_reports.filter("run_date IS NOT NULL").drop("run")
