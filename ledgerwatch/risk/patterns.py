"""Detect suspicious patterns in the history that the three risk rules do not cover."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from ledgerwatch.functions.money import cast_to_total, total
from ledgerwatch.functions.times import seconds_between
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.running import (
    asof_join,
    with_running_totals,
    with_rolling_sums,
)
from ledgerwatch.risk.context import DEFAULT_AUTH_METHOD, filter_successful_logins
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import Tables

INACTIVE_STATUSES = ("FROZEN", "CLOSED")


def with_sender(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's `customer_id`, dropping transactions whose sending account has no owner."""
    senders = accounts.filter("customer_id IS NOT NULL").selectExpr(
        "account_id AS from_account_id", "customer_id"
    )
    return lookup_join(transactions, senders, ["from_account_id"], "inner")


def get_logins_at_transaction_time(history: Tables) -> DataFrame:
    """Return the sender's latest successful login on the device at or before each transaction."""
    join_keys = ["customer_id", "device_id"]
    transactions = with_sender(history["transactions"], history["accounts"])
    logins = filter_successful_logins(history["auth_logs"]).selectExpr(
        *join_keys, "ts", "auth_id", "upper(auth_method) AS auth_method"
    )
    joined_df = asof_join(
        transactions.select("transaction_id", *join_keys, "ts"), logins, join_keys, "ts"
    )
    return joined_df.select(
        "transaction_id",
        "customer_id",
        "latest.auth_id",
        coalesce("latest.auth_method", lit(DEFAULT_AUTH_METHOD)).alias("auth_method"),
        seconds_between(col("latest.ts"), col("ts")).alias("seconds_since_login"),
    )


def find_foreign_device_transactions(history: Tables) -> DataFrame:
    """Return transactions made on a device whose owner is known and is not the sender."""
    devices = history["devices"].selectExpr(
        "device_id",
        "customer_id AS device_owner_id",
        "is_verified IS TRUE AS device_verified",
    )
    transactions = with_sender(history["transactions"], history["accounts"])
    return (
        lookup_join(transactions, devices, ["device_id"], "inner")
        .filter("customer_id != device_owner_id")
        .select("transaction_id", "customer_id", *devices.columns, "amount")
    )


def summarize_inactive_account_activity(history: Tables) -> DataFrame:
    """Summarize the transactions sent and received by each frozen or closed account."""
    inactive_accounts = (
        history["accounts"]
        .selectExpr("account_id", "customer_id", "upper(status) AS status")
        .filter(col("status").isin(*INACTIVE_STATUSES))
    )
    unpivoted_df = history["transactions"].selectExpr(
        "amount",
        "ts",
        "stack(2, from_account_id, true, to_account_id, false) AS (account_id, is_sent)",
    )
    activity_df = unpivoted_df.groupBy("account_id").agg(
        count_if("is_sent").alias("sent_count"),
        total(expr("if(is_sent, amount, 0)")).alias("sent_amount"),
        expr("count_if(NOT is_sent) AS received_count"),
        total(expr("if(is_sent, 0, amount)")).alias("received_amount"),
        F.max("ts").alias("last_txn_at"),
    )
    return inactive_accounts.join(activity_df, "account_id")


def find_split_payments(
    history: Tables,
    policy: Policy = Policy(),
    window_duration: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find payments within the high-value limit whose rolling sum exceeds the daily limit.

    The rolling window ends at each payment and does not reset at midnight. A customer's payments
    with the same timestamp share a window.
    """
    small_transactions = history["transactions"].filter(
        f"ts IS NOT NULL AND amount > 0 AND amount <= {policy.high_value_limit}"
    )
    payments = with_sender(small_transactions, history["accounts"])
    payments = payments.select("transaction_id", "customer_id", "ts", "amount")
    sum_exprs = {"window_count": lit(1), "window_amount": col("amount")}
    rolling_df = with_rolling_sums(
        payments, ["customer_id"], "ts", window_duration, sum_exprs
    )
    return rolling_df.filter(f"window_amount > {policy.daily_limit}").select(
        "transaction_id",
        "customer_id",
        "ts",
        "window_count",
        cast_to_total("window_amount").alias("window_amount"),
    )


def find_failed_login_streaks(auth_logs: DataFrame, min_length: int = 3) -> DataFrame:
    """Find consecutive failed logins per customer and device, and whether a success followed.

    Uses gaps-and-islands grouping: the count of preceding non-failed logins gives a streak and
    the login that ends it the same group id.
    """
    partition_keys = ["customer_id", "device_id"]
    logins = auth_logs.dropna(subset=[*partition_keys, "ts"]).selectExpr(
        *partition_keys,
        "ts",
        "auth_id",
        "auth_status <=> 'FAIL' AS failed",
        "auth_status <=> 'SUCCESS' AS succeeded",
    )
    running_counts_df = with_running_totals(
        logins,
        partition_keys,
        ["ts", "auth_id"],
        sums={"breaks": expr("int(NOT failed)")},
    )
    return (
        running_counts_df.groupBy(
            *partition_keys, expr("breaks - int(NOT failed) AS streak")
        )
        .agg(
            expr("min(struct(ts, auth_id)) AS first"),
            expr("count_if(failed) AS fail_count"),
            expr("max(if(failed, ts, NULL)) AS ended_at"),
            expr("any(succeeded) AS followed_by_success"),
        )
        .filter(f"fail_count >= {min_length}")
        .selectExpr(
            "first.auth_id AS first_auth_id",
            *partition_keys,
            "fail_count",
            "first.ts AS started_at",
            "ended_at",
            "followed_by_success",
        )
    )
