"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a DataFrame with possibly skewed join keys to a lookup table with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise
    splits skewed partitions. It splits them only when both sides come straight from a shuffle and
    no later step relies on their partitioning. A plain equi-join prevents that whenever the lookup
    table or the result is aggregated by the join key; a null-safe join never shares a shuffle with
    an aggregation. Consecutive lookups on the same keys would share one, so merge their tables.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        match_nulls: Treat null keys as equal. By default a null key matches nothing.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables, adding a leading `table_name` column."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )


def values_to_df(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create one row per value. Union it with the rows to count so empty groups show as 0."""
    return spark.sql("SELECT 1").select(explode(lit(list(values))).alias(column))
