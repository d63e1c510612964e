"""Idempotent maintenance jobs that keep individual tables up to date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, to_date

from ledgerwatch.functions.json_values import record_json
from ledgerwatch.functions.money import exceeds_max_amount
from ledgerwatch.operators.groups import first_per_key, last_per_key
from ledgerwatch.operators.joins import union_with_table_name
from ledgerwatch.quality.references import CHILD_SPECS, find_early_arrivals
from ledgerwatch.risk.audit import find_missed_alerts, with_alert_ids
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import ALERTS, DEVICES, TRANSACTIONS, FieldType, Tables
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import RunTable, Table
from ledgerwatch.sources.warehouse import Warehouse

_PENDING_ROWS_SCHEMA = (
    "table_name string, seq bigint, run_date date, awaited_references int, days_waited int,"
    " record_json string, release_date date"
)


class DatePartitionedTransactions:
    """Transaction history partitioned by transaction date.

    Rows merged from a batch keep their `seq`.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"seq bigint, {TRANSACTIONS.stored_schema}, txn_date date"
        self._table = RunTable(spark, path, schema, ["txn_date"])

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, stored_df: DataFrame) -> None:
        self._write("stored", stored_df.withColumn("seq", expr("bigint(NULL)")))

    def merge(self, staged_df: DataFrame) -> int:
        """Insert the first row for each new ID into its date partition, even if it arrives late.

        Rows with a missing ID or an oversized amount are ignored. No existing file is rewritten.
        """
        valid_df = staged_df.filter("transaction_id != 0").filter(
            isnull("amount") | ~exceeds_max_amount("amount")
        )
        deduplicated_df = first_per_key(valid_df, ["transaction_id"], "seq")
        new_df = deduplicated_df.join(self.read(), "transaction_id", "left_anti")
        new_df = new_df.withColumn("amount", col("amount").cast(FieldType.MONEY.value))
        return self._write(uuid.uuid4().hex, new_df)

    def _write(self, part_name: str, df: DataFrame) -> int:
        dated_df = df.select(
            "seq", *TRANSACTIONS.columns, to_date("ts").alias("txn_date")
        )
        return self._table.part(part_name).write(dated_df.hint("rebalance", "txn_date"))


class CurrentDevices:
    """The latest state of each device, with its `outcome` from the most recent merge."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, f"{DEVICES.stored_schema}, outcome string")

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, stored_df: DataFrame) -> None:
        self._table.write(
            stored_df.selectExpr(*DEVICES.columns, "'UNCHANGED' AS outcome")
        )

    def merge(self, staged_df: DataFrame) -> None:
        """Upsert the latest staged row for each device. Already verified devices stay verified."""
        value_columns = DEVICES.columns[1:]
        latest_df = last_per_key(
            staged_df.filter("device_id != 0"), ["device_id"], "seq"
        )
        source_df = latest_df.select("device_id", struct(*value_columns).alias("new"))
        target_df = self.read().select("device_id", struct(*value_columns).alias("old"))
        is_verified = expr("if(old.is_verified, true, new.is_verified)")
        merged = coalesce(col("new").withField("is_verified", is_verified), "old")
        outcome = """CASE WHEN old IS NULL THEN 'INSERTED'
                          WHEN merged = old THEN 'UNCHANGED' ELSE 'UPDATED' END"""
        self._table.write(
            target_df.join(source_df, "device_id", "full")
            .withColumn("merged", merged)
            .selectExpr("device_id", "merged.*", f"{outcome} AS outcome")
        )


def backfill_alerts(
    history: Tables, warehouse: Warehouse, policy: Policy = Policy()
) -> DataFrame:
    """Re-audit the full history, append any alerts missing from the warehouse and return them.

    Args:
        history: The tables to audit, usually `warehouse.read()`.
    """
    run_id = f"backfill-{uuid.uuid4().hex}"
    stored_alerts = warehouse.read()["alerts"]
    missed_alerts = find_missed_alerts(history, stored_alerts, policy)
    warehouse.append(ALERTS, with_alert_ids(missed_alerts, stored_alerts), run_id)
    return warehouse.appended_by(run_id)["alerts"]


def defer_early_arrivals(batch: Tables, history: Tables, output: str) -> DataFrame:
    """Write rows that arrived before their parents to holding tables and return the written rows.

    `released` is partitioned by the run date on which a row's last parent arrives. `waiting` holds
    rows that are still missing a parent. Both store the original values in `record_json`.
    """
    early_arrivals = snapshot(find_early_arrivals(batch, history))
    records_by_table = {}
    for spec in CHILD_SPECS:
        table_arrivals = early_arrivals.filter(col("table_name") == spec.name).drop(
            "table_name"
        )
        joined_df = table_arrivals.join(batch[spec.name].drop("run_date"), "seq")
        records_by_table[spec.name] = joined_df.select(
            *table_arrivals.columns, record_json(spec).alias("record_json")
        )
    deferred_df = union_with_table_name(records_by_table)

    released_table = Table(
        deferred_df.sparkSession,
        f"{output}/released",
        _PENDING_ROWS_SCHEMA,
        ["release_date"],
    )
    waiting_table = Table(
        deferred_df.sparkSession, f"{output}/waiting", _PENDING_ROWS_SCHEMA
    )
    released_table.write(deferred_df.filter("release_date IS NOT NULL"))
    waiting_table.write(deferred_df.filter("release_date IS NULL"))
    return (
        released_table.read()
        .unionByName(waiting_table.read())
        .select(*early_arrivals.columns, "record_json")
    )
