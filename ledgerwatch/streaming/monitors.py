"""Tables maintained incrementally from streams. No watermarks are used, so late data is kept."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from ledgerwatch.analytics.dashboard import compute_success_rates, compute_daily_totals
from ledgerwatch.functions.money import TOTAL_TYPE, cast_to_total
from ledgerwatch.functions.times import truncate_to_hour
from ledgerwatch.operators.groups import last_per_key
from ledgerwatch.operators.joins import union_all
from ledgerwatch.operators.running import asof_join
from ledgerwatch.operators.sieve import KeyBloomFilter, bloom_key_sql
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import (
    DatePartitionedTable,
    RunTable,
    Table,
    build_partition_filter,
)
from ledgerwatch.streaming.feeds import (
    MICRO_BATCHES_PER_COMPACTION,
    process_available,
    process_available_updates,
    write_micro_batch,
)

_RESULT_SCHEMA = (
    "seq bigint, transaction_id bigint, device_id bigint, has_login boolean,"
    " last_login_at timestamp_ntz, week date"
)


class LiveTimeline:
    """Maintains the dashboard's daily timeline: precomputed historical plus streamed totals."""

    def __init__(self, history: DataFrame, path: str):
        schema = f"txn_date date, txn_count bigint, total_amount {TOTAL_TYPE}"
        self.table = Table(history.sparkSession, f"{path}/timeline", schema)
        self._history = Table(history.sparkSession, f"{path}/history", schema)
        self._checkpoint = f"{path}/checkpoint"
        if not self.table.exists():
            self._history.write(compute_daily_totals(history))
            self.table.write(self._history.read())

    def run(self, transactions: DataFrame) -> None:
        process_available_updates(
            compute_daily_totals(transactions), self.take, self._checkpoint
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the dates that changed. Totals are cumulative, so replays are idempotent."""
        history = self._history.read().toDF("txn_date", "stored_count", "stored_amount")
        updates = batch_df.join(history, "txn_date", "left").select(
            "txn_date",
            expr("txn_count + coalesce(stored_count, 0) AS txn_count"),
            cast_to_total(expr("total_amount + coalesce(stored_amount, 0)")).alias(
                "total_amount"
            ),
        )
        _upsert(self.table, updates, ["txn_date"])


class HourlySuccessRates:
    """Maintains the login success rate per clock hour and authentication method."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "hour_start timestamp_ntz, auth_method string, attempt_count bigint,"
            " success_count bigint, success_rate double, meets_target boolean"
        )
        self.table = Table(spark, f"{path}/rates", schema)
        self._checkpoint = f"{path}/checkpoint"

    def run(self, auth_logs: DataFrame) -> None:
        logins = auth_logs.dropna(subset=["ts", "auth_method"])
        rates = compute_success_rates(
            logins, truncate_to_hour("ts").alias("hour_start"), "auth_method"
        )
        process_available_updates(rates, self.take, self._checkpoint)

    def take(self, updates: DataFrame, batch_id: int) -> None:
        _upsert(self.table, updates, ["hour_start", "auth_method"])


class RecentLogins:
    """Tracks whether each transaction was preceded by a recent successful login on its device.

    A stream-stream outer join could only emit unmatched transactions by dropping late logins.
    Instead, each micro-batch appends a result to `answers` for each of its transactions, and a row
    to `corrections` for each earlier result that its logins change. Prior rows are read only from
    the relevant week partitions, and shuffled only if they share a device and time range with a
    new row. Both logs are periodically compacted into `table`, which has one row per transaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, within: timedelta = timedelta(minutes=15)
    ):
        login_schema = "device_id bigint, ts timestamp_ntz, week date"
        match_schema = f"seq bigint, transaction_id bigint, last_login_at timestamp_ntz, {login_schema}"
        self.table = DatePartitionedTable(
            spark, f"{path}/transactions", _RESULT_SCHEMA, ["week"]
        )
        self.answers = RunTable(spark, f"{path}/answers", match_schema, ["week"])
        self.corrections = RunTable(
            spark, f"{path}/corrections", match_schema, ["week"]
        )
        self._logins = RunTable(spark, f"{path}/logins", login_schema, ["week"])
        self._checkpoint = f"{path}/checkpoint"
        self._within = within

    def run(self, transactions: DataFrame, auth_logs: DataFrame) -> None:
        logins = auth_logs.filter("auth_status = 'SUCCESS'").select("device_id", "ts")
        events = union_all(
            [transactions.select("seq", "transaction_id", *logins.columns), logins]
        )
        process_available(
            events.filter("ts IS NOT NULL AND device_id != 0"),
            self.take,
            self._checkpoint,
        )

    def read(self) -> DataFrame:
        """Return one row per transaction with its current `has_login` and `last_login_at`."""
        pending, _ = self._unsettled()
        return (
            _aggregate_login_matches(self.table.read(), pending)
            if pending
            else self.table.read()
        ).drop("week")

    def settle(self) -> None:
        """Compact pending results and corrections into `table`, rewriting only affected weeks."""
        pending, batch_ids = self._unsettled()
        if pending:
            merged = _aggregate_login_matches(
                self.table.read().filter(build_partition_filter(pending, "week")),
                pending,
            )
            self.table.write(
                merged.hint("rebalance", "week"), note=" ".join(sorted(batch_ids))
            )

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of transactions (`seq` set) and successful logins (`seq` null)."""
        events = snapshot(events.withColumn("week", _truncate_to_week(col("ts"))))
        transactions = events.filter("seq IS NOT NULL")
        logins = events.filter("seq IS NULL").select("device_id", "ts", "week")
        prior_logins, prior_matches = self._earlier_rows_near(events, batch_id)

        matches = self._matched(transactions, logins.unionByName(prior_logins))
        candidates = prior_matches.withColumnRenamed("last_login_at", "before")
        has_newer_login = (
            "last_login_at IS NOT NULL AND (before IS NULL OR before < last_login_at)"
        )
        corrections = (
            self._matched(candidates, logins).filter(has_newer_login).drop("before")
        )
        write_micro_batch(
            batch_id,
            (self.answers, matches),
            (self.corrections, corrections),
            (self._logins, logins),
        )
        if batch_id and batch_id % MICRO_BATCHES_PER_COMPACTION == 0:
            self.settle()

    def _unsettled(self) -> tuple[DataFrame | None, set[str]]:
        """Return the rows not yet compacted into `table` (or None) and all micro-batch ids."""
        batch_ids = self.answers.runs() & self.corrections.runs()
        pending_ids = batch_ids.difference(self.table.note().split())
        logs = [
            log.read_with_run(log.runs() - pending_ids)
            for log in (self.answers, self.corrections)
        ]
        return union_all(logs) if pending_ids else None, batch_ids

    def _earlier_rows_near(self, events: DataFrame, batch_id: int) -> list[DataFrame]:
        within = lit(self._within)
        bucket_seconds = max(1, math.ceil(self._within.total_seconds()))
        bucket = f"floor(bigint(ts - TIMESTAMP_NTZ '0001-01-01') / {bucket_seconds})"
        keys = [
            bloom_key_sql("slot", "device_id", f"{bucket} + {offset}")
            for offset in (-1, 0, 1)
        ]
        bloom_filter = KeyBloomFilter(
            events.selectExpr(f"explode(array({', '.join(keys)}))")
        )
        week_bounds = _truncate_to_week(col("ts") - within), _truncate_to_week(
            col("ts") + within
        )
        weeks = explode(sequence(*week_bounds, expr("INTERVAL 7 DAYS"))).alias("week")
        week_filter = build_partition_filter(events.select(weeks), "week")
        logins, matches = (
            table.read(without_run=batch_id) for table in (self._logins, self.answers)
        )
        # Materialize the result, since every job that applies the Bloom filter rebroadcasts it.
        candidates = snapshot(
            bloom_filter.passing(
                union_all([matches, logins]).filter(week_filter), keys[1]
            )
        )
        return [
            candidates.filter("seq IS NULL").select(logins.columns),
            candidates.filter("seq IS NOT NULL"),
        ]

    def _matched(self, transactions: DataFrame, logins: DataFrame) -> DataFrame:
        matched = asof_join(transactions, logins.drop("week"), ["device_id"], "ts")
        is_recent = col("latest.ts") >= col("ts") - lit(self._within)
        last_login = when(is_recent, col("latest.ts"))
        return matched.withColumn("last_login_at", last_login).drop("latest")


def _aggregate_login_matches(*match_dfs: DataFrame) -> DataFrame:
    last_login = F.max("last_login_at")
    transactions = union_all(match_dfs).groupBy(
        "seq", "transaction_id", "device_id", "week"
    )
    return transactions.agg(
        last_login.isNotNull().alias("has_login"), last_login.alias("last_login_at")
    )


def _truncate_to_week(timestamp: Column) -> Column:
    return trunc(to_date(timestamp), "week")


def _upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> None:
    """Upsert `updates` by `keys`. Rewrites the whole table, so use it only on small tables."""
    versions = [
        table.read().withColumn("age", lit(0)),
        updates.withColumn("age", lit(1)),
    ]
    table.write(last_per_key(union_all(versions), keys, "age").drop("age"))
