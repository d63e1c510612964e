"""Per-key aggregations. All use map-side partial aggregation, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Return the full row with the lowest `order_col` for each key."""
    return _select_one_per_key(df, keys, order_col, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Return the full row with the highest `order_col` for each key."""
    return _select_one_per_key(df, keys, order_col, max_by)


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Return each non-null value's count and `share` of the total, most frequent first."""
    counts_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )
    total = counts_df.select(F.sum(count_col)).scalar()
    shares_df = counts_df.withColumn("share", col(count_col) / total)
    return shares_df.orderBy(desc(count_col), column)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    selected_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, order_col).alias("_picked")
    )
    return selected_df.select(*keys, "_picked.*")
