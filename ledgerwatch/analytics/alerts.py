"""Reports on the alerts in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    row_number,
    sort_array,
    struct,
)

from ledgerwatch.functions.money import cast_to_total, coalesce_zero, total
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.schema import Tables


def build_review_cases(history: Tables) -> DataFrame:
    """Aggregate alerts into one case per transaction, with sender and device details if known."""
    cases = (
        history["alerts"]
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("alert_count"),
            array_join(sort_array(collect_set("alert_type")), ",").alias("alert_types"),
            expr("any(alert_level <=> 'HIGH') AS has_high"),
            F.min("created_at").alias("first_raised_at"),
        )
    )
    accounts = history["accounts"].selectExpr(
        "account_id AS from_account_id", "customer_id", "status AS account_status"
    )
    customers = history["customers"].selectExpr("customer_id", "name AS customer_name")
    enriched = cases.join(history["transactions"], "transaction_id", "left")
    enriched = lookup_join(
        enriched, lookup_join(accounts, customers, ["customer_id"]), ["from_account_id"]
    )
    enriched = lookup_join(
        enriched, history["devices"].select("device_id", "device_type"), ["device_id"]
    )
    detail_columns = [
        "amount",
        "ts",
        "customer_id",
        "customer_name",
        "account_status",
        "device_type",
    ]
    return enriched.select(*cases.columns, *detail_columns)


def compute_daily_alert_rates(history: Tables) -> DataFrame:
    """Compute the fraction of each date's transactions that triggered each alert type."""
    transactions = history["transactions"].filter("ts IS NOT NULL")
    transactions = transactions.selectExpr(
        "transaction_id", "amount", "date(ts) AS txn_date"
    )
    alerts = history["alerts"].select("transaction_id", "alert_type")
    alerted_totals = (
        transactions.join(alerts.distinct(), "transaction_id")
        .groupBy("txn_date", "alert_type")
        .agg(count("*").alias("alerted_count"), F.sum("amount").alias("alerted_amount"))
    )
    # Build a date spine so that each alert type also gets a row for dates with no alerts.
    date_spine = (
        transactions.groupBy("txn_date")
        .agg(count("*").alias("txn_count"))
        .select(collect_list(struct("txn_date", "txn_count")))
    )
    alert_types = (
        alerts.select("alert_type")
        .distinct()
        .withColumn("calendar", date_spine.scalar())
    )
    type_date_pairs = alert_types.select("alert_type", inline("calendar"))
    return type_date_pairs.join(
        alerted_totals, ["txn_date", "alert_type"], "left"
    ).withColumns(
        {
            "alerted_count": coalesce_zero("alerted_count"),
            "alerted_amount": cast_to_total("alerted_amount"),
            "alert_rate": coalesce_zero("alerted_count") / col("txn_count"),
        }
    )


def get_top_alerted_customers(history: Tables, top_n: int = 100) -> DataFrame:
    """Return the top N customers per alert type, ranked by distinct alerted transactions.

    Spark applies the `top_n` limit within each task, before shuffling by alert type.
    """
    alerts = history["alerts"].select("alert_type", "customer_id", "transaction_id")
    amounts = history["transactions"].select("transaction_id", "amount")
    rank_window = Window.partitionBy("alert_type").orderBy(
        desc("alerted_count"), desc("alerted_amount"), "customer_id"
    )
    return (
        lookup_join(alerts.dropna().distinct(), amounts, ["transaction_id"])
        .groupBy("alert_type", "customer_id")
        .agg(count("*").alias("alerted_count"), total("amount").alias("alerted_amount"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("alert_type", "place", "customer_id", "alerted_count", "alerted_amount")
    )
