"""Connected components, for grouping members that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import get_max_task_rows
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot


def group_by_shared_values(
    df: DataFrame, member_col: str, shared_col: str
) -> DataFrame:
    """Group the members that share a `shared_col` value with another, directly or transitively.

    Members with the same value are linked to the smallest of them rather than pairwise, so a
    value shared by a million members produces only a million edges.

    Returns:
        The member column (a bigint), `group_id` (the group's smallest member) and `group_size`.
    """
    hubs_df = df.groupBy(shared_col).agg(
        F.min(member_col).alias("hub"), F.max(member_col).alias("last")
    )
    linked_df = lookup_join(df, hubs_df.filter("hub < last"), [shared_col], "inner")
    labels_df = snapshot(
        connected_components(linked_df.selectExpr("hub AS a", f"{member_col} AS b"))
    )
    groups_df = labels_df.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members_df = lookup_join(labels_df, groups_df, ["label"], "inner")
    return members_df.selectExpr(f"node AS {member_col}", "group_id", "group_size")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each `node` of the edges (`a`, `b`) a `label` that identifies its component.

    Each iteration contracts every node into the neighbour with the lowest random rank, shrinking
    any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Once the remaining edges fit in one task, union-find labels them there.
    """
    contractions = []
    edges_df, edge_count = snapshot_with_count(_deduplicate_edges(edges_df))
    while edge_count > get_max_task_rows(edges_df.sparkSession):
        contraction_df = snapshot(
            _find_min_rank_neighbours(edges_df, seed=len(contractions))
        )
        contractions.append(contraction_df)
        for endpoint in ("a", "b"):
            edges_df = lookup_join(
                edges_df, contraction_df.toDF(endpoint, "merged"), [endpoint], "inner"
            )
            edges_df = edges_df.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges_df, edge_count = snapshot_with_count(_deduplicate_edges(edges_df))

    labels_df = _label_in_single_partition(edges_df)
    for contraction_df in reversed(contractions):
        labels_df = lookup_join(
            contraction_df, labels_df.toDF("merged", "label"), ["merged"]
        )
        labels_df = labels_df.selectExpr("node", "coalesce(label, merged) AS label")
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_rank_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the lowest-ranked among itself and its neighbours, as `merged`."""
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower",
    )
    return endpoints_df.groupBy("node").agg(
        expr(f"min_by(lower, xxhash64({seed}, lower)) AS merged")
    )


def _label_in_single_partition(edges_df: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(b)] = find_root(a)
        nodes = list(parent)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(find_root, nodes), pa.int64()),
        ]
        yield pa.record_batch(columns, ["node", "label"])

    return edges_df.coalesce(1).mapInArrow(
        label_components, "node bigint, label bigint"
    )
