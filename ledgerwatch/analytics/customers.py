"""Customer profiles aggregated from the warehouse tables, one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerwatch.functions.money import cast_to_total, coalesce_zero
from ledgerwatch.schema import Tables


def build_spending_profiles(history: Tables) -> DataFrame:
    """Aggregate accounts, balances and outgoing transactions per customer, defaulting totals to 0.

    Transactions are pre-aggregated per account, so high-volume accounts do not skew the joins.
    """
    sent_per_account = (
        history["transactions"]
        .groupBy(col("from_account_id").alias("account_id"))
        .agg(
            count("*").alias("sent"),
            F.sum("amount").alias("amount"),
            F.max("ts").alias("ts"),
        )
    )
    per_customer = (
        history["accounts"]
        .join(sent_per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"),
            *[F.sum(name).alias(name) for name in ("balance", "sent", "amount")],
            F.max("ts").alias("last_sent_at"),
        )
    )
    return (
        history["customers"]
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("accounts").alias("account_count"),
            cast_to_total("balance").alias("total_balance"),
            coalesce_zero("sent").alias("sent_count"),
            cast_to_total("amount").alias("sent_amount"),
            "last_sent_at",
        )
    )


def build_risk_profiles(history: Tables) -> DataFrame:
    """Aggregate device, account, spending, login and alert metrics per customer."""
    conditions_by_table = {
        "devices": {
            "device_count": "true",
            "unverified_devices": "is_verified IS NOT TRUE",
        },
        "auth_logs": {"login_count": "true", "failed_logins": "auth_status = 'FAIL'"},
        "alerts": {"alert_count": "true", "high_alerts": "alert_level = 'HIGH'"},
    }
    spending = profiles = build_spending_profiles(history)
    for table, conditions in conditions_by_table.items():
        counts = [
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in conditions.items()
        ]
        per_customer = history[table].groupBy("customer_id").agg(*counts)
        profiles = profiles.join(per_customer, "customer_id", "left").fillna(
            0, list(conditions)
        )
    return profiles.select(
        "customer_id",
        *conditions_by_table["devices"],
        *spending.columns[1:],
        *conditions_by_table["auth_logs"],
        *conditions_by_table["alerts"],
    )
