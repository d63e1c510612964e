"""Streaming jobs that apply the risk rules to transactions.

The owner, login, device and stored spend lookups are materialized once, when a job first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerwatch.functions.money import TOTAL_TYPE, cast_to_total, total
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.risk import context
from ledgerwatch.risk.audit import ALERT_COLUMNS, ALERT_SCHEMA
from ledgerwatch.risk.rules import Policy, generate_alerts
from ledgerwatch.risk.totals import with_daily_total
from ledgerwatch.schema import Tables
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.datasets import get_session
from ledgerwatch.sources.scratch import snapshot
from ledgerwatch.sources.tables import RunTable, build_partition_filter
from ledgerwatch.streaming.feeds import (
    process_available,
    start,
    write_micro_batch,
    materialize_once,
)

_CUSTOMER_DAY_KEYS = ["customer_id", "txn_date"]


class TransactionAlerts:
    """Generates the stateless, per-transaction alerts: high value and unverified device."""

    def __init__(
        self, batch: Tables, history: Tables, path: str, policy: Policy = Policy()
    ):
        self._spark = get_session(batch)
        self._path = path
        self._policy = policy
        device_lookup = "devices", context.get_verified_devices(
            batch["devices"], history["devices"]
        )
        self._owners, self._logins, self._devices = _materialize_lookups(
            batch, history, path, device_lookup
        )

    def run(self, transactions: DataFrame) -> None:
        enriched_df = context.with_owner(transactions, self._owners)
        enriched_df = context.with_device_status(
            context.with_auth_method(enriched_df, self._logins), self._devices
        )
        alerts_df = generate_alerts(
            enriched_df, [self._policy.high_value_rule(), self._policy.device_rule()]
        )
        # The file sink logs each micro-batch's files, so a replay does not duplicate alerts.
        writer = alerts_df.select(*ALERT_COLUMNS).writeStream.format("parquet")
        writer = writer.option("path", f"{self._path}/alerts")
        start(writer, f"{self._path}/checkpoint").awaitTermination()

    def read(self) -> DataFrame:
        return self._spark.read.schema(ALERT_SCHEMA).parquet(f"{self._path}/alerts")


class DailyLimitAlerts:
    """Tracks each customer's daily totals across micro-batches and alerts above the limit.

    Each micro-batch's daily increments are stored in a table rather than in per-key streaming
    state, which would route all rows of a high-volume customer through one task. Days never
    expire, so late rows count toward their own date. A micro-batch reads only the stored spend
    and totals partitions for its own dates. Micro-batches must arrive in `seq` order.
    """

    def __init__(
        self, batch: Tables, history: Tables, path: str, policy: Policy = Policy()
    ):
        spark = get_session(batch)
        daily_total_schema = f"txn_date date, daily_total {TOTAL_TYPE}"
        self.alerts = RunTable(
            spark, f"{path}/alerts", f"{ALERT_SCHEMA}, {daily_total_schema}"
        )
        self._added = RunTable(
            spark,
            f"{path}/totals",
            f"customer_id bigint, txn_date date, spent {TOTAL_TYPE}, was_strong boolean",
            ["txn_date"],
        )
        self._checkpoint = f"{path}/checkpoint"
        self._policy = policy
        spend_lookup = (
            "spend",
            context.aggregate_daily_spend(history["transactions"]),
            "txn_date",
        )
        self._owners, self._logins, self._spend = _materialize_lookups(
            batch, history, path, spend_lookup
        )

    def run(self, transactions: DataFrame) -> None:
        process_available(transactions, self.take, self._checkpoint)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        df = context.with_auth_method(
            context.with_owner(batch_df, self._owners), self._logins
        )
        date_filter = build_partition_filter(
            batch_df.selectExpr("date(ts) AS txn_date"), "txn_date"
        )
        df = context.with_stored_spend(df, self._spend.filter(date_filter))
        df = df.select(
            "seq",
            "transaction_id",
            *_CUSTOMER_DAY_KEYS,
            "amount",
            "auth_method",
            "stored_spend",
        )
        df = snapshot(df)
        batch_totals_df = df.groupBy(*_CUSTOMER_DAY_KEYS).agg(
            total("amount").alias("spent"),
            F.max(self._policy.lifts_daily_limit()).alias("was_strong"),
        )

        prior_totals_df = (
            self._added.read(without_run=batch_id)
            .filter(date_filter)
            .groupBy(*_CUSTOMER_DAY_KEYS)
            .agg(F.sum("spent").alias("spent"), F.max("was_strong").alias("was_strong"))
        )
        df = with_daily_total(df, self._policy)
        running_totals_df = lookup_join(
            df, prior_totals_df, _CUSTOMER_DAY_KEYS, match_nulls=True
        ).withColumns(
            {
                "daily_total": cast_to_total(expr("daily_total + coalesce(spent, 0)")),
                "strong_auth_seen": expr("strong_auth_seen OR was_strong IS TRUE"),
            }
        )
        alerts_df = generate_alerts(
            running_totals_df, [self._policy.daily_limit_rule()]
        )
        alerts_df = alerts_df.select(*ALERT_COLUMNS, "txn_date", "daily_total")
        write_micro_batch(
            batch_id, (self.alerts, alerts_df), (self._added, batch_totals_df)
        )


def _materialize_lookups(
    batch: Tables, history: Tables, path: str, extra_lookup: tuple
) -> list[DataFrame]:
    """Materialize owners, logins and an extra lookup given as `(name, df, *partition_columns)`."""
    lookups = [
        ("owners", context.get_account_owners(batch["accounts"], history["accounts"])),
        ("logins", context.get_last_delivered_logins(batch["auth_logs"])),
        extra_lookup,
    ]
    return run_concurrently(
        get_session(batch),
        lambda t: materialize_once(f"{path}/{t[0]}", *t[1:]),
        lookups,
    )
