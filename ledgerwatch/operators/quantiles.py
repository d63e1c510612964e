"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.running import with_running_totals


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Decimal],
) -> DataFrame:
    """Compute each group's quantiles by linear interpolation at position probability * (n - 1).

    The built-in `percentile` collects a group's values in one task. Here each distinct value
    gets its positions from a running count instead. Decimal values give decimal results.

    Args:
        df: Rows with non-null keys and values.
        probabilities: The quantiles to compute, from 0 to 1, keyed by output column name.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative_df = with_running_totals(
        counts_df, keys, [value_col], sums={"through": col("copies")}
    )
    sizes_df = df.groupBy(*keys).agg(count("*").alias("size"))

    def weight_value(probability: Decimal) -> Column:
        """Weight a distinct value from 1 at the quantile position to 0 a full position away."""
        position = f"({probability} * (size - 1))"
        distance = (
            f"greatest(through - copies - {position}, {position} - (through - 1), 0)"
        )
        scale = -probability.as_tuple().exponent
        weight = expr(f"1 - least({distance}, 1)").cast(
            f"decimal({scale + 1}, {scale})"
        )
        return col(value_col) * weight

    quantiles = [
        F.sum(weight_value(probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        lookup_join(cumulative_df, sizes_df, keys, "inner")
        .groupBy(*keys)
        .agg(*quantiles)
    )
