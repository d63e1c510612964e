"""Model queries over a dataset directory. Trained models are saved to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.models import amounts, anomalies, likelihood, segments
from ledgerwatch.sources.datasets import read_dataset, read_stored
from ledgerwatch.sources.scratch import new_scratch_path


def unusual_amount_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming transactions over three standard deviations above their account's baseline."""
    batch, history = read_dataset(spark, sf_dir)
    return amounts.find_amount_outliers(batch["transactions"], history["transactions"])


def alert_likelihood_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict alert probabilities for the last 14 days of transactions, training on earlier ones."""
    return likelihood.train_and_score_holdout(
        read_stored(spark, sf_dir), new_scratch_path(spark, "alert-model")
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into four segments by spending and balance."""
    return segments.segment_customers(read_stored(spark, sf_dir))


def transaction_anomaly_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all incoming transactions that violate no rule by anomaly score."""
    batch, history = read_dataset(spark, sf_dir)
    counts_table = anomalies.train_anomaly_model(
        history, new_scratch_path(spark, "anomaly-model")
    )
    ranked_df = anomalies.rank_anomalies(
        batch, history, anomalies.AnomalyModel.load(counts_table)
    )
    flagged_df = anomalies.with_takeover_flag(ranked_df, history["transactions"])
    return flagged_df.select(
        "seq", "transaction_id", "score", "rank", "is_flagged", "takeover_like"
    )
