"""Per-account payment amount baselines, on a log scale since amounts are long-tailed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, ln, stddev_samp

from ledgerwatch.operators.joins import lookup_join


def compute_amount_baselines(transactions: DataFrame, min_count: int = 10) -> DataFrame:
    """Compute the mean and standard deviation of log amounts per sender.

    Only senders with at least `min_count` positive amounts and non-zero variance are included.
    """
    return (
        transactions.filter("amount > 0")
        .groupBy("from_account_id")
        .agg(
            count("*").alias("history_count"),
            avg(ln("amount")).alias("log_mean"),
            stddev_samp(ln("amount")).alias("log_deviation"),
            expr("min(amount) < max(amount) AS varies"),
        )
        .filter(f"history_count >= {min_count} AND varies")
        .drop("varies")
    )


def with_z_score(transactions: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the log amount's `z_score` against the sender's baseline, or null if there is none."""
    joined_df = lookup_join(transactions, baselines, ["from_account_id"])
    z_score = expr("try_divide(ln(amount) - log_mean, log_deviation)")
    return joined_df.withColumn("z_score", z_score).drop("log_mean", "log_deviation")


def find_amount_outliers(
    transactions: DataFrame, history_df: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return incoming transactions whose z-score against the sender's history exceeds `threshold`."""
    return (
        with_z_score(transactions, compute_amount_baselines(history_df))
        .filter(col("z_score") > threshold)
        .select(
            "seq",
            "transaction_id",
            "from_account_id",
            "amount",
            "history_count",
            "z_score",
        )
    )
