"""Metrics from fixed-size sketches, for when a full sort or shuffle is too expensive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
)

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.risk.rules import Policy

PERCENTILE_ACCURACY = 10_000
"""A quantile's rank error is at most its group's row count divided by this value."""

HLL_LG_CONFIG_K = 14
"""HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%."""

ROLE_ID_COLUMNS = {
    "sender": "from_account_id",
    "receiver": "to_account_id",
    "device": "device_id",
}


def estimate_balance_quartiles(accounts: DataFrame) -> DataFrame:
    """Estimate balance quartiles per account type and currency, with exact count, min and max."""
    group_cols = ["account_type", "currency"]
    return (
        accounts.dropna(subset=[*group_cols, "balance"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("account_count"),
            F.min("balance").alias("min_balance"),
            *_approx_quantile_columns(
                "balance", {"q1": 0.25, "median": 0.5, "q3": 0.75}
            ),
            F.max("balance").alias("max_balance"),
        )
    )


def estimate_daily_percentiles(
    transactions: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Estimate daily p50, p95 and p99 amounts, and count those above the high-value limit."""
    return (
        transactions.dropna(subset=["ts", "amount"])
        .groupBy(to_date("ts").alias("txn_date"))
        .agg(
            count("*").alias("txn_count"),
            count_if(col("amount") > policy.high_value_limit).alias(
                "above_limit_count"
            ),
            *_approx_quantile_columns("amount", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        )
    )


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    quantiles = percentile_approx(
        column, list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_active_ids(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active accounts and devices per day, per week and overall.

    Transactions are scanned once to build daily HLL sketches, which are merged for longer periods.
    """
    measures = {"active_accounts": "from_account_id", "active_devices": "device_id"}
    daily_sketches = (
        transactions.filter("ts IS NOT NULL")
        .groupBy(to_date("ts").alias("day"))
        .agg(
            count("*").alias("txn_count"),
            *[
                hll_sketch_agg(id_col, HLL_LG_CONFIG_K).alias(name)
                for name, id_col in measures.items()
            ],
        )
    )
    periods_sql = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (period, start)"
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("period", "start")
        .agg(
            expr("coalesce(start, min(day)) AS period_start"),
            F.sum("txn_count").alias("txn_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in measures
            ],
        )
        .drop("start")
    )


def find_heavy_hitters(
    transactions: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find senders, receivers and devices in at least a `min_support` fraction of transactions.

    The first pass counts hash buckets instead of ids. A frequent id always falls in a frequent
    bucket, so the second pass counts only ids in those buckets and avoids shuffling the long tail
    (Fang et al., "Computing iceberg queries efficiently", 1998). There are no false negatives.
    """
    min_count = transactions.count() * min_support
    stack_args = ", ".join(
        f"'{role}', {column}" for role, column in ROLE_ID_COLUMNS.items()
    )
    bucketed_ids = (
        transactions.selectExpr(
            f"stack({len(ROLE_ID_COLUMNS)}, {stack_args}) AS (role, id)"
        )
        .filter("id IS NOT NULL")
        .withColumn("bucket", expr(f"pmod(xxhash64(id), {int(64 / min_support)})"))
    )
    is_frequent = col("count") >= min_count
    frequent_buckets = (
        bucketed_ids.groupBy("role", "bucket").count().filter(is_frequent)
    )
    # At most 1 / min_support buckets per role can be frequent, which bounds the broadcast size.
    candidates = lookup_join(
        bucketed_ids, broadcast(frequent_buckets), ["role", "bucket"], "left_semi"
    )
    heavy_hitters = candidates.groupBy("role", "id").count().filter(is_frequent)
    return heavy_hitters.withColumnRenamed("count", "txn_count")
