"""Distributed stage of the metric-space join: split regions until each fits in a single task."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, min_by, xxhash64

from ledgerwatch.llm.links import EDGE_COUNT_SCHEMA, replicate_to_tiles
from ledgerwatch.llm.tasks import map_groups
from ledgerwatch.llm.voronoi import (
    PIVOT_CANDIDATES,
    MAX_SPLIT_RATIO,
    MetricJoin,
    join_region,
    join_tile,
    split_lane,
)
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot

# Estimated cost of one set to a task, measured in elements.
_WEIGHT_EXPR = "size(elements) + size(marks) + 64"

# Pair count grows faster than memory use, so regions with more sets than this are split even if
# the sets are small.
_MAX_SETS_PER_TASK = 1024
_MIN_BLOCK_SIZE = 128

_MEMBER_COLUMNS = ["region", "node", "copies", "elements", "marks"]
_SPLIT_SCHEMA = (
    "region string, node bigint, copies bigint, elements array<bigint>, marks array<bigint>,"
    " parent string, is_home boolean, in_core boolean"
)


def join_regions(join: MetricJoin, members: DataFrame) -> DataFrame:
    """Self-join each region and return per-node edge counts.

    `members` must have `region`, `node`, `copies`, `elements` (distinct values) and `marks`.
    """
    sizes = members.groupBy("region").agg(expr(f"sum({_load(join)}) AS weight"))
    sizes = sizes.withColumn("is_useful", lit(True))
    results = []
    while True:
        sizes, oversized_count = snapshot_with_count(
            sizes, f"weight > {join.task_elements}"
        )
        if not oversized_count:
            return union_all([*results, _join_small_regions(join, members)])
        oversized = sizes.filter(f"weight > {join.task_elements}").select(
            "region", "is_useful"
        )
        results.append(
            _join_small_regions(
                join, lookup_join(members, oversized, ["region"], "left_anti")
            )
        )
        dense = oversized.filter("NOT is_useful")
        splittable = oversized.filter("is_useful")
        if not dense.isEmpty():
            results.append(
                _join_tiled_regions(
                    join, lookup_join(members, dense, ["region"], "left_semi")
                )
            )
        if splittable.isEmpty():
            return union_all(results)
        members = snapshot(_split_regions(join, members, sizes))
        sizes = _compute_cell_sizes(members, _load(join))
        results.append(_count_core_edges(members))


def _load(join: MetricJoin) -> str:
    return f"greatest({_WEIGHT_EXPR}, {join.task_elements // _MAX_SETS_PER_TASK})"


def _split_regions(join: MetricJoin, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Split oversized regions, salting each into enough buckets (`lane`) to bound task size.

    A region's pivot candidates are replicated to every lane, so all lanes select the same pivots.
    """
    lane_counts = sizes.filter(f"is_useful AND weight > {join.task_elements}")
    lane_counts = lane_counts.selectExpr(
        "region", f"ceil(weight / {join.task_elements}) AS lanes"
    )
    members = snapshot(
        lookup_join(members.select(_MEMBER_COLUMNS), lane_counts, ["region"], "inner")
    )
    slot = expr(f"pmod(xxhash64(region, node), {PIVOT_CANDIDATES}) AS slot")
    candidates = members.groupBy("region", "lanes", slot).agg(
        min_by("elements", xxhash64("node", "region")).alias("elements")
    )
    candidates = candidates.selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane", "true AS is_candidate"
    )
    salted = members.selectExpr(
        "*", "pmod(xxhash64(node), lanes) AS lane", "false AS is_candidate"
    )
    lane_keys = ["region", "lane"]
    partitioned = union_all([salted, candidates]).repartition(*lane_keys)
    sort_order = [desc("is_candidate"), "slot"]
    return map_groups(
        partitioned, lane_keys, partial(split_lane, join), _SPLIT_SCHEMA, sort_order
    )


def _join_small_regions(join: MetricJoin, members: DataFrame) -> DataFrame:
    regions = members.select(_MEMBER_COLUMNS).repartition("region")
    return map_groups(
        regions, ["region"], partial(join_region, join), EDGE_COUNT_SCHEMA, ["node"]
    )


def _join_tiled_regions(join: MetricJoin, members: DataFrame) -> DataFrame:
    """Run a tiled self-join on regions too large for one task and too dense to split by pivots.

    Blocks are as large as a task allows, unless that would yield too few tiles to use all
    partitions.
    """
    num_partitions = get_shuffle_partitions(members.sparkSession)
    target_blocks = math.isqrt(2 * num_partitions)

    def count_blocks(predicate: str) -> Column:
        by_size = (
            f"ceil(sum(if({predicate}, {_WEIGHT_EXPR}, 0)) / {join.task_elements / 2})"
        )
        by_count = (
            f"least(ceil(count_if({predicate}) / {_MIN_BLOCK_SIZE}), {target_blocks})"
        )
        return expr(f"bigint(greatest({by_size}, {by_count}))")

    members = snapshot(members.select(_MEMBER_COLUMNS))
    modal_marks = members.groupBy("region").agg(
        expr("mode(get(marks, 0), true) AS usual_mark")
    )
    is_settled = expr("coalesce(array_contains(marks, usual_mark), false)")
    flagged = lookup_join(members, modal_marks, ["region"], "inner").withColumn(
        "settled", is_settled
    )
    block_counts = flagged.groupBy("region", "usual_mark").agg(
        count_blocks("NOT settled").alias("blocks"),
        count_blocks("settled").alias("settled_blocks"),
    )
    with_block_counts = lookup_join(members, block_counts, ["region"], "inner")
    tiles = replicate_to_tiles(
        with_block_counts, col("blocks"), col("settled_blocks"), is_settled
    )
    # Assign a region's tiles round-robin; hashing would overload some partitions and leave many empty.
    partition_expr = (
        f"int(pmod(hash(region) + (high * (high + 1) div 2 + low), {num_partitions}))"
    )
    partitioned = tiles.repartitionById(num_partitions, expr(partition_expr))
    tile_keys = ["region", "low", "high"]
    return map_groups(
        partitioned, tile_keys, partial(join_tile, join), EDGE_COUNT_SCHEMA
    )


def _compute_cell_sizes(members: DataFrame, load_expr: str) -> DataFrame:
    cells = members.groupBy("parent", "region").agg(
        expr(f"sum({load_expr}) AS weight"),
        expr(f"sum(if(is_home, {load_expr}, 0)) AS own"),
    )
    parent_window = Window.partitionBy("parent")
    split_ratio = F.sum(F.pow("weight", 2)).over(parent_window) / F.pow(
        F.sum("own").over(parent_window), 2
    )
    return cells.select(
        "region", "weight", (split_ratio <= MAX_SPLIT_RATIO).alias("is_useful")
    )


def _count_core_edges(members: DataFrame) -> DataFrame:
    core = members.filter("in_core").select("region", "node", "copies")
    totals = core.groupBy("region").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("total")
    )
    with_totals = lookup_join(core, totals, ["region"], "inner")
    return with_totals.selectExpr(
        "node", "hub AS connected_to", "total - copies AS n_links"
    )
