"""Earliest arrival times along time-respecting paths in a temporal graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ledgerwatch.operators.groups import first_per_key
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.sweep import (
    StatefulPredicate,
    range_partition_and_sort,
    estimate_partition_count,
    apply_stateful_predicate,
)
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot

_ARRIVAL_COLUMNS = ["target", "ts", "hop_id", "is_start"]


def compute_earliest_arrivals(hops: DataFrame) -> DataFrame:
    """Find the earliest hop that reaches each target on a path from any starting hop.

    A path can be extended by any hop that leaves its last target at a strictly later time. Hops
    that cannot improve a known arrival are pruned, and the rest are range-partitioned by time and
    scanned in order. Each iteration follows a path to the end of its partition, so a path of any
    length needs at most one iteration per partition.

    Args:
        hops: Non-null `hop_id`, `source`, `target`, `ts` and `is_start`.

    Returns:
        `target` with the `ts`, `hop_id` and `is_start` of that hop. Ties go to the lowest `hop_id`.
    """
    hops = snapshot(hops)
    arrivals = _earliest_hop_per_target(hops.filter("is_start"))
    targets_df = hops.selectExpr("target AS source").distinct()
    pending_df = lookup_join(
        hops.filter("NOT is_start"), targets_df, ["source"], "left_semi"
    )
    while True:
        arrivals = snapshot(arrivals)
        pending_df, pending_count = snapshot_with_count(
            _filter_improving_hops(pending_df, arrivals)
        )
        num_partitions = estimate_partition_count(pending_df, pending_count)
        sorted_df = range_partition_and_sort(
            pending_df, num_partitions, ["ts", "hop_id"]
        )
        flagged_df = apply_stateful_predicate(
            sorted_df,
            _make_arrival_predicate,
            ["source", "target", "ts", "can_leave"],
            "is_first",
        )
        updates_df, update_count = snapshot_with_count(
            flagged_df.filter("is_first").select(*_ARRIVAL_COLUMNS)
        )
        arrivals = _earliest_hop_per_target(arrivals.unionByName(updates_df))
        if num_partitions == 1 or not update_count:
            return arrivals


def _earliest_hop_per_target(hops: DataFrame) -> DataFrame:
    return first_per_key(
        hops.select(*_ARRIVAL_COLUMNS), ["target"], struct("ts", "hop_id")
    )


def _filter_improving_hops(hops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep hops that would improve their target's arrival.

    Adds `can_leave`, which is true if the source is known to be reached strictly before the hop.
    """
    target_arrivals = arrivals.selectExpr("target", "struct(ts, hop_id) AS best")
    source_arrivals = arrivals.selectExpr("target AS source", "ts AS source_ts")
    improving_df = lookup_join(hops, target_arrivals, ["target"]).filter(
        "best IS NULL OR struct(ts, hop_id) < best"
    )
    return (
        lookup_join(improving_df, source_arrivals, ["source"])
        .withColumn("can_leave", expr("coalesce(source_ts < ts, false)"))
        .drop("best", "source_ts")
    )


def _make_arrival_predicate() -> StatefulPredicate:
    arrival_times: dict[int, datetime] = {}

    def is_first_arrival(
        source: int, target: int, ts: datetime, can_leave: bool
    ) -> bool:
        if target in arrival_times or not (
            can_leave or arrival_times.get(source, ts) < ts
        ):
            return False
        arrival_times[target] = ts
        return True

    return is_first_arrival
