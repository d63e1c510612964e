"""Customer segmentation by spending and balance, as a basis for per-segment limits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from ledgerwatch.analytics.customers import build_spending_profiles
from ledgerwatch.schema import Tables
from ledgerwatch.sources.scratch import snapshot

SEGMENT_FEATURES = ("sent_count", "sent_amount", "total_balance")

_MAX_INIT_ATTEMPTS = 20


def segment_customers(
    history: Tables, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's features and the 0-based `segment` assigned by k-means.

    A run that leaves a cluster empty is retried with the next seed. If there are at most
    `num_segments` distinct points, each becomes its own segment.
    """
    profiles = snapshot(
        build_spending_profiles(history).select("customer_id", *SEGMENT_FEATURES)
    )
    scaled_df = _with_scaled_features(profiles)
    distinct_points = sorted(
        scaled_df.select("point").distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        rank_terms = [
            (col("point") > lit(point)).cast("int") for (point,) in distinct_points
        ]
        return scaled_df.select(
            *profiles.columns, sum(rank_terms, lit(0)).alias("segment")
        )

    for attempt_seed in range(seed, seed + _MAX_INIT_ATTEMPTS):
        k_means = KMeans(
            k=num_segments,
            seed=attempt_seed,
            predictionCol="segment",
            maxIter=100,
            tol=0.005,
        )
        model = k_means.fit(scaled_df)
        if all(model.summary.clusterSizes):
            return model.transform(scaled_df).select(*profiles.columns, "segment")
    raise RuntimeError(f"No start of k-means filled all {num_segments} segments")


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add the log-transformed, standardised features. Constant features are set to 0."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in SEGMENT_FEATURES]
    stats = profiles.selectExpr(
        *[
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in log_exprs
        ]
    ).first()
    scaled_cols = [
        (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for expr, (mean, stddev) in zip(log_exprs, stats)
    ]
    return profiles.withColumn("point", array(*scaled_cols)).withColumn(
        "features", array_to_vector("point")
    )
