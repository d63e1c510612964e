"""Cluster similar rows into connected components without materializing all matching pairs.

Rows with identical content are deduplicated into one *node*. Tasks compare nodes in tiles of
bounded size and emit one *edge count* record per node: the number of rows it matches in that tile,
and one node it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.sources.scratch import snapshot

EDGE_COUNT_SCHEMA = "node bigint, connected_to bigint, n_links bigint"


class EdgeAccumulator:
    """Accumulates edge counts and a union-find forest for one task's nodes, indexed by position."""

    def __init__(self, node_ids: Sequence[int], copy_counts: Sequence[int]):
        self._nodes = np.asarray(node_ids, np.int64)
        self._copies = np.asarray(copy_counts, np.int64)
        self._links = np.zeros(len(node_ids), np.int64)
        self._roots = np.arange(len(node_ids))

    def add_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge for each pair of node indices. Each edge must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._connect(left, right)

    def add_clique(self, indices: np.ndarray) -> None:
        """Add an edge between every pair of the given nodes."""
        self._links[indices] += self._copies[indices].sum() - self._copies[indices]
        self._connect(indices[:-1], indices[1:])

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """Return an `EDGE_COUNT_SCHEMA` row for each node with at least one edge."""
        linked = np.flatnonzero(self._links)
        columns = (
            self._nodes[linked],
            self._nodes[self._roots[linked]],
            self._links[linked],
        )
        return zip(*(column.tolist() for column in columns))

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents


def add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row` ID to a DataFrame with an `id` and a binary content `digest`.

    The row IDs are stable only after the DataFrame is materialized. A null digest marks a row that
    must not match any other, so it is replaced with a unique digest.
    """
    df = df.withColumn("row", monotonically_increasing_id())
    return df.withColumn("digest", expr("coalesce(digest, binary(string(row)))"))


def deduplicate_nodes(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the output of `add_row_ids` into one `node` per digest.

    Each node has its row count in `copies` and the `content_columns` of an arbitrary copy.
    """
    nodes = df.groupBy("digest").agg(
        expr("min(struct(isnull(id) AS unnamed, id, digest, row)) AS leader"),
        count("*").alias("copies"),
        any_value(struct(*content_columns)).alias("content"),
    )
    return nodes.selectExpr(
        "digest", "leader", "leader.row AS node", "copies", "content.*"
    )


def replicate_to_tiles(
    nodes: DataFrame, num_blocks: Column, num_settled_blocks: Column, settled: Column
) -> DataFrame:
    """Replicate a group's nodes across tiles so that each pair is compared in exactly one tile.

    Nodes are hashed into blocks. A tile is a pair of blocks, `low` and `high`, and `block`
    identifies which side a node is on. Nodes flagged as `settled` do not need to be compared with
    each other, so they go into separate blocks that are paired only with unsettled blocks.
    """
    node_hash = xxhash64("node")
    block = when(settled, num_blocks + pmod(node_hash, num_settled_blocks)).otherwise(
        pmod(node_hash, num_blocks)
    )
    num_partners = when(settled, num_blocks).otherwise(num_blocks + num_settled_blocks)
    assigned = nodes.filter(num_blocks > 0).withColumn("block", block)
    assigned = assigned.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile_columns = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    return assigned.withColumns(tile_columns).drop("partner")


def assign_components(
    df: DataFrame, nodes: DataFrame, edge_counts: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to the output of `add_row_ids`.

    The component ID is the smallest `id` in the component. Exactly one row with that `id` is
    marked as `kept`.
    """
    edge_counts = snapshot(edge_counts)
    labels = connected_components(
        edge_counts.selectExpr("node AS a", "connected_to AS b")
    )
    node_attrs = nodes.selectExpr("node", "digest", "leader", "copies - 1 AS n_links")
    for extra_attrs in (edge_counts.drop("connected_to"), labels):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    nodes = snapshot(
        node_attrs.groupBy("node").agg(
            F.max("digest").alias("digest"),
            F.max("leader").alias("leader"),
            F.sum("n_links").alias("n_links"),
            coalesce(F.max("label"), "node").alias("label"),
        )
    )
    representatives = nodes.groupBy("label").agg(F.min("leader").alias("leader"))
    labeled_nodes = lookup_join(
        nodes.select("digest", "n_links", "label"), representatives, ["label"], "inner"
    )
    output_columns = {
        "component_id": col("leader.id"),
        "kept": expr("row = leader.row"),
    }
    return (
        lookup_join(df, labeled_nodes, ["digest"], "inner")
        .withColumns(output_columns)
        .drop("label", "leader")
    )
