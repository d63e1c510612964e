"""Graph analysis of direct and transitive links between customers and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledgerwatch.functions.text import strip
from ledgerwatch.operators.arrivals import compute_earliest_arrivals
from ledgerwatch.operators.components import group_by_shared_values
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.risk.patterns import with_sender
from ledgerwatch.risk.rules import Policy
from ledgerwatch.schema import Tables
from ledgerwatch.sources.scratch import snapshot


def find_identity_clusters(
    customers: DataFrame, stored_customers: DataFrame
) -> DataFrame:
    """Cluster batch and stored customer ids that are linked by shared national ids."""
    edges_df = (
        union_all([customers, stored_customers])
        .select("customer_id", strip("national_id").alias("national_id"))
        .filter("customer_id != 0 AND national_id != ''")
    )
    clusters_df = group_by_shared_values(edges_df, "customer_id", "national_id")
    stored_ids_df = stored_customers.selectExpr("customer_id", "true AS known")
    return clusters_df.join(stored_ids_df, "customer_id", "left").selectExpr(
        "customer_id",
        "group_id AS cluster_id",
        "group_size AS cluster_size",
        "known IS NOT NULL AS is_stored",
    )


def find_shared_device_groups(history: Tables) -> DataFrame:
    """Find connected components of customers who own, log in on or pay from the same devices."""
    payment_devices_df = (
        history["transactions"].select("from_account_id", "device_id").distinct()
    )
    payment_devices_df = with_sender(payment_devices_df, history["accounts"])
    sources = [history["devices"], history["auth_logs"], payment_devices_df]
    edges_df = union_all(df.select("customer_id", "device_id") for df in sources)
    edges_df = snapshot(edges_df.dropna().distinct())

    shared_devices_df = edges_df.groupBy("device_id").count().filter("count > 1")
    shared_counts_df = (
        lookup_join(edges_df, shared_devices_df, ["device_id"], "left_semi")
        .groupBy("customer_id")
        .agg(count("*").alias("shared_devices"))
    )
    return group_by_shared_values(edges_df, "customer_id", "device_id").join(
        shared_counts_df, "customer_id"
    )


def trace_reachable_accounts(history: Tables, policy: Policy = Policy()) -> DataFrame:
    """Return the earliest time funds from a large HIGH-alert transfer could reach each account.

    Funds are traced through any number of later transfers above the high-value limit.
    """
    large_transfers = history["transactions"].filter(
        f"amount > {policy.high_value_limit} AND ts IS NOT NULL"
        " AND from_account_id != to_account_id"
    )
    high_alerts = history["alerts"].filter("alert_level = 'HIGH'")
    high_alerts = high_alerts.selectExpr("transaction_id", "true AS alerted").distinct()
    edges_df = large_transfers.join(high_alerts, "transaction_id", "left").selectExpr(
        "transaction_id AS hop_id",
        "from_account_id AS source",
        "to_account_id AS target",
        "ts",
        "alerted IS NOT NULL AS is_start",
    )
    return compute_earliest_arrivals(edges_df).selectExpr(
        "target AS account_id",
        "ts AS reached_at",
        "hop_id AS via_transaction_id",
        "is_start AS is_direct",
    )
