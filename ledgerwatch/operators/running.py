"""Skew-safe running totals, as-of joins and rolling windows that split large groups across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerwatch.functions.money import coalesce_zero
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.session import get_max_task_rows
from ledgerwatch.sources.scratch import snapshot

MAX_CHUNKS = 20_000
"""Approximate upper bound on the chunk count. Chunk size grows with the input to stay within it."""


@dataclass(frozen=True)
class _RunningAggregates:
    """The columns to aggregate with a running sum (`sums`) or a running maximum (`peaks`)."""

    sums: Sequence[str]
    peaks: Sequence[str]

    def aggregates(self) -> dict[str, Column]:
        return {**{n: F.sum(n) for n in self.sums}, **{n: F.max(n) for n in self.peaks}}

    def over(
        self, window: WindowSpec, last_row: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, last_row)
        return {name: agg.over(frame) for name, agg in self.aggregates().items()}

    def continued(self, carry_col: str) -> dict[str, Column]:
        """Combine each aggregate with the field of the same name in the `carry_col` struct."""
        sums = {
            n: expr(f"coalesce({n} + {carry_col}.{n}, {n}, {carry_col}.{n})")
            for n in self.sums
        }
        return {**sums, **{n: greatest(n, f"{carry_col}.{n}") for n in self.peaks}}


@dataclass(frozen=True)
class _GroupsBySize:
    """Rows split into small and large groups, with the number of chunks the large groups need."""

    small: DataFrame
    large: DataFrame | None = None
    piece_count: int = 0


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add sums and maxima over each group's rows up to and including the current one.

    Small groups use a single window. A group too large for one task is split into consecutive
    chunks: each is accumulated independently, then combined with the preceding chunks' totals.

    Args:
        keys: The grouping columns; null is treated as a regular value.
        order_cols: Sort columns that together are unique within a group.
        sums: The expressions to sum, keyed by output column name.
        peaks: The expressions to take the maximum of, keyed by output column name.
        sized_by: The same rows' keys from a cheaper plan, such as one before some joins, used
            to measure group sizes.
    """
    sums, peaks = sums or {}, peaks or {}
    running_aggs = _RunningAggregates(list(sums), list(peaks))
    groups = _split_by_group_size(df.withColumns({**sums, **peaks}), keys, sized_by)
    small_df = groups.small.withColumns(
        running_aggs.over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    if not groups.piece_count:
        return small_df
    large_df = _accumulate_in_chunks(
        groups.large, groups.piece_count, keys, order_cols, running_aggs
    )
    return _union_with_matching_schema(small_df, large_df)


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> _GroupsBySize:
    """Separate the groups that are larger than one chunk from the rest.

    A count over the keys alone detects whether any exist. Only then are the rows materialized,
    because they will be read several times.
    """
    sizes_df = (sized_by or df).groupBy(*keys).agg(count("*").alias("_size"))
    row_count, max_group_size = sizes_df.agg(F.sum("_size"), F.max("_size")).first()
    chunk_size = max(get_max_task_rows(df.sparkSession), (row_count or 0) // MAX_CHUNKS)
    if (max_group_size or 0) <= chunk_size:
        return _GroupsBySize(df)

    df = snapshot(df)
    sizes_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    sizes_df = snapshot(sizes_df.filter(f"_size > {chunk_size}"))
    large_row_count = sizes_df.agg(F.sum("_size")).first()[0]

    # At most MAX_CHUNKS groups can be larger than a chunk, which bounds the broadcast size.
    large_keys_df = broadcast(sizes_df.drop("_size"))
    return _GroupsBySize(
        small=lookup_join(df, large_keys_df, keys, "left_anti", match_nulls=True),
        large=lookup_join(df, large_keys_df, keys, "left_semi", match_nulls=True),
        piece_count=math.ceil(large_row_count / chunk_size),
    )


def _union_with_matching_schema(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Union both results using the schema of `small_df`, as summing chunks widens decimal types."""
    return small_df.union(
        large_df.select([col(f.name).cast(f.dataType) for f in small_df.schema])
    )


def _accumulate_in_chunks(
    df: DataFrame,
    num_chunks: int,
    keys: Sequence[str],
    order_cols: Sequence[str],
    running_aggs: _RunningAggregates,
) -> DataFrame:
    # Range boundaries are resampled in each job, so materialize the chunks to keep them stable.
    partitioned_df = df.repartitionByRange(num_chunks, *keys, *order_cols)
    chunks_df = snapshot(partitioned_df.withColumn("_piece", spark_partition_id()))
    chunk_keys = [*keys, "_piece"]

    chunk_aggs = [agg.alias(name) for name, agg in running_aggs.aggregates().items()]
    preceding_totals = running_aggs.over(
        Window.partitionBy(*keys).orderBy("_piece"), last_row=-1
    )
    carry_df = (
        chunks_df.groupBy(*chunk_keys).agg(*chunk_aggs).withColumns(preceding_totals)
    )
    # Safe to broadcast: one row per group and chunk, so at most a few times MAX_CHUNKS rows.
    carry_df = broadcast(
        carry_df.select(*chunk_keys, struct(*preceding_totals).alias("_carried"))
    )

    partial_totals_df = chunks_df.withColumns(
        running_aggs.over(Window.partitionBy(*chunk_keys).orderBy(*order_cols))
    )
    joined_df = lookup_join(partial_totals_df, carry_df, chunk_keys, match_nulls=True)
    return joined_df.withColumns(running_aggs.continued("_carried")).drop(
        "_piece", "_carried"
    )


def asof_join(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the `latest` event for each row's key at or before the row's time.

    `latest` is a struct of the event's time and its other columns, whose greatest values break
    ties. Null keys and times match nothing. Rows and events are unioned into one timeline, which
    avoids joining each row to every event with the same key.
    """
    payload_cols = [name for name in events_df.columns if name not in (*keys, time_col)]
    events_df = events_df.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, struct(time_col, *payload_cols).alias("latest")
    )
    timeline_df = union_all([df, events_df]).withColumns(
        # The tiebreaker does not affect results. It lets rows with equal timestamps span chunks.
        {"_is_row": isnull("latest"), "_tie": monotonically_increasing_id()}
    )
    order_cols = [time_col, "_is_row", "_tie"]
    filled_df = with_running_totals(
        timeline_df, keys, order_cols, peaks={"latest": col("latest")}
    )
    return filled_df.filter("_is_row").drop("_is_row", "_tie")


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add sums over the rows of the same key with a time in (time - duration, time].

    The cost is linear regardless of how many rows a window holds. For small groups, each total
    is the difference of two running sums. For large groups, each value is added to a running sum
    at its time and subtracted one `duration` later, so the work can be split into chunks.

    Args:
        df: Rows with non-null times and values.
    """
    epoch_micros_sql = f"bigint(CAST({time_col} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18,6)) * 1000000)"
    duration_micros = duration // timedelta(microseconds=1)
    groups = _split_by_group_size(
        df.withColumns({**sums, "_at": expr(epoch_micros_sql)}), keys
    )

    window = Window.partitionBy(*keys).orderBy("_at")
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = window.rangeBetween(Window.unboundedPreceding, -duration_micros)
    rolling_sums = {
        n: F.sum(n).over(cumulative_window)
        - coalesce_zero(F.sum(n).over(expired_window))
        for n in sums
    }
    small_df = groups.small.withColumns(rolling_sums).drop("_at")
    if not groups.piece_count:
        return small_df

    additions_df = groups.large.select(*keys, "_at", *sums)
    expirations_df = additions_df.selectExpr(
        *keys, f"_at + {duration_micros}", *[f"-{name}" for name in sums]
    )
    delta_aggs = [F.sum(name).alias(name) for name in sums]
    deltas_df = (
        additions_df.union(expirations_df).groupBy(*keys, "_at").agg(*delta_aggs)
    )
    running_aggs = _RunningAggregates(list(sums), peaks=[])
    totals_df = _accumulate_in_chunks(
        deltas_df, 2 * groups.piece_count, keys, ["_at"], running_aggs
    )
    return _union_with_matching_schema(
        small_df,
        lookup_join(
            groups.large.drop(*sums), totals_df, [*keys, "_at"], match_nulls=True
        ),
    )
