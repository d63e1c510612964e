"""Near-duplicate embedding detection using tiled int8 matrix products with exact error bounds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ledgerwatch.llm import links
from ledgerwatch.llm.frames import to_isolated_session
from ledgerwatch.llm.links import EdgeAccumulator
from ledgerwatch.llm.tasks import map_groups, release_memory
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import rebind_to_session
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot

_CHUNK_ROWS = 1024
_MAX_RECOMPUTED_VALUES = 1 << 21

# Well above the float32 rounding error accumulated when deriving bounds from a dot product.
_ROUNDING_TOLERANCE = 1e-5

_VECTOR_SPACE_KEYS = ["label", "width"]
_TILE_KEYS = [*_VECTOR_SPACE_KEYS, "low", "high"]
# The bound depends on the order within a pair, so screening and verification must sort alike.
_SORT_KEYS = ["block", "node"]
_QUANTISED_COLUMNS = ["node", "copies", *_VECTOR_SPACE_KEYS, "codes", "scale", "error"]
_SCREENED_SCHEMA = f"{links.EDGE_COUNT_SCHEMA}, block bigint, low bigint, high bigint"

_IS_FINITE_NONZERO = """
    forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)
"""


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, *, block_values: int = 1 << 23
) -> DataFrame:
    """Find connected components of same-label vectors with cosine similarity >= `threshold`.

    Identical vectors are deduplicated, and each distinct vector is quantised once. Each label is
    split into blocks, however large it is, and a task processes the int8 codes of two blocks (a
    tile) at a time. Their dot products give lower and upper bounds on every cosine similarity.
    Full vectors are joined back to a tile only for the pairs the bounds leave undecided, which
    are then recomputed. The result matches an all-pairs comparison in double precision.

    A vector has no edges if its label is null, if it is null, empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions are never connected. Every input
    row produces an output row: repeated rows are duplicates of each other, and a null `vec_id` is
    the component ID only if the component has no other ID. Empty input produces an empty result.

    Args:
        embeddings: Has `vec_id`, `embedding` and `label`; other columns are ignored.
        block_values: Approximate number of vector elements per block, which bounds task memory.

    Returns:
        `vec_id`, `n_links` (the number of other rows directly connected), `component_id` (the
        smallest `vec_id` in the component) and `kept`, which is true for one row with that ID.
    """
    vectors_df = to_isolated_session(
        embeddings.selectExpr(
            "vec_id AS id", "label", "CAST(embedding AS array<double>) AS vector"
        )
    )
    is_usable = expr(f"coalesce(label IS NOT NULL AND {_IS_FINITE_NONZERO}, false)")
    digest = when(col("usable"), unhex(sha2(to_json(struct("label", "vector")), 256)))
    hashed_df = vectors_df.withColumn("usable", is_usable).withColumn("digest", digest)
    rows_df = snapshot(links.add_row_ids(hashed_df))
    nodes_df = snapshot(links.deduplicate_nodes(rows_df, ["usable", "label", "vector"]))

    quantise_udf = arrow_udf(_quantise, "codes binary, scale float, error float")
    quantised_df = nodes_df.filter("usable").withColumn(
        "quantised", quantise_udf("vector")
    )
    columns = [
        "node",
        "copies",
        "label",
        "size(vector) AS width",
        "quantised.*",
        "vector",
    ]
    edge_counts_df = _compute_edge_counts(
        snapshot(quantised_df.selectExpr(columns)), threshold, block_values
    )

    result_df = links.assign_components(
        rows_df.select("id", "row", "digest"), nodes_df, edge_counts_df
    )
    result_df = result_df.selectExpr("id AS vec_id", "n_links", "component_id", "kept")
    return rebind_to_session(embeddings.sparkSession, result_df)


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as `scales * codes`, with the L2 norm of each quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
        )
        return cls(codes, scales, errors.astype(np.float32))

    def __getitem__(self, rows: slice) -> QuantisedVectors:
        return QuantisedVectors(self.codes[rows], self.scales[rows], self.errors[rows])

    def cosines(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated pairwise cosine similarities with `other` and their error bounds.

        With u = û + e and v = v̂ + f, u·v - û·v̂ = e·v + û·f. By Cauchy-Schwarz its magnitude is
        at most |e| + (1 + |e|) |f|.
        """
        # BLAS has no int8 matmul, so use a float type wide enough to hold the results exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        margins = (
            np.outer(1 + self.errors, other.errors)
            + (self.errors + _ROUNDING_TOLERANCE)[:, None]
        )
        return products * np.outer(self.scales, other.scales), margins


def _compute_edge_counts(
    quantised_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Count edges confirmed by the int8 bounds, plus those found by verifying undecided pairs."""
    num_blocks = expr(f"ceil(count(*) * width / {block_values}) AS blocks")
    sized_df = lookup_join(
        quantised_df.select(_QUANTISED_COLUMNS),
        quantised_df.groupBy(*_VECTOR_SPACE_KEYS).agg(num_blocks),
        _VECTOR_SPACE_KEYS,
        "inner",
    )
    tiles_df = links.replicate_to_tiles(
        sized_df, col("blocks"), lit(0), settled=lit(False)
    )
    screen, verify = (
        partial(func, threshold=threshold) for func in (_screen_tile, _verify_tile)
    )
    screened_df = map_groups(
        tiles_df.repartition(*_TILE_KEYS),
        _TILE_KEYS,
        screen,
        _SCREENED_SCHEMA,
        _SORT_KEYS,
    )
    screened_df, undecided_count = snapshot_with_count(screened_df, "n_links IS NULL")
    confirmed_df = screened_df.filter("n_links IS NOT NULL").select(
        "node", "connected_to", "n_links"
    )
    if not undecided_count:
        return confirmed_df
    undecided_df = screened_df.filter("n_links IS NULL").select(
        "node", "block", "low", "high"
    )
    undecided_df = undecided_df.join(quantised_df, "node").repartition(*_TILE_KEYS)
    return confirmed_df.union(
        map_groups(
            undecided_df, _TILE_KEYS, verify, links.EDGE_COUNT_SCHEMA, _SORT_KEYS
        )
    )


def _quantise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for vectors in batches:
        widths = pc.list_value_length(vectors).to_numpy()
        codes = np.empty(len(vectors), object)
        scales_and_errors = np.empty((2, len(vectors)), np.float32)
        for width in np.unique(widths):
            mask = widths == width
            scaled, norms = _rescale_vectors(
                vectors.filter(mask).flatten().to_numpy().reshape(-1, width)
            )
            quantised = QuantisedVectors.of(scaled / norms[:, None])
            codes[mask] = np.array([row.tobytes() for row in quantised.codes], object)
            scales_and_errors[:, mask] = quantised.scales, quantised.errors
        columns = [pa.array(codes, pa.binary()), *scales_and_errors]
        yield pa.StructArray.from_arrays(columns, ["codes", "scale", "error"])
    release_memory()


def _screen_tile(rows: Iterator[Any], threshold: float) -> Iterator[tuple]:
    """Yield a tile's confirmed edge counts, then the block and tile of each undecided node."""
    rows = list(rows)
    edges = EdgeAccumulator([row.node for row in rows], [row.copies for row in rows])
    is_undecided = np.zeros(len(rows), bool)
    for a, b, is_confirmed in _find_candidate_pairs(rows, threshold):
        edges.add_pairs(a[is_confirmed], b[is_confirmed])
        is_undecided[a[~is_confirmed]] = is_undecided[b[~is_confirmed]] = True
    yield from ((*edge_row, None, None, None) for edge_row in edges.rows())
    for row in map(rows.__getitem__, np.flatnonzero(is_undecided)):
        yield row.node, None, None, row.block, row.low, row.high


def _verify_tile(
    rows: Iterator[Any], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Re-screen the undecided nodes to recover their pairs, and count edges in full precision."""
    rows = list(rows)
    edges = EdgeAccumulator([row.node for row in rows], [row.copies for row in rows])
    vectors, norms = _rescale_vectors(np.stack([row.vector for row in rows]))
    for a, b, is_confirmed in _find_candidate_pairs(rows, threshold):
        pairs = np.stack([a[~is_confirmed], b[~is_confirmed]])
        num_batches = 1 + pairs.shape[1] * vectors.shape[1] // _MAX_RECOMPUTED_VALUES
        for left, right in np.array_split(pairs, num_batches, axis=1):
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= threshold
            edges.add_pairs(left[is_match], right[is_match])
    return edges.rows()


def _find_candidate_pairs(
    rows: Sequence[Any], threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs whose upper bound meets the threshold, and whether the lower bound does too."""
    codes = np.frombuffer(b"".join(row.codes for row in rows), np.int8).reshape(
        len(rows), -1
    )
    quantised = QuantisedVectors(
        codes, *np.array([(row.scale, row.error) for row in rows], np.float32).T
    )
    low_count = sum(row.block == row.low for row in rows)
    for left in _chunk_slices(0, low_count):
        for right in _chunk_slices(
            left.start if rows[0].low == rows[0].high else low_count, len(rows)
        ):
            estimates, margins = quantised[left].cosines(quantised[right])
            a, b = np.nonzero(estimates + margins >= threshold)
            in_upper_triangle = a + left.start < b + right.start
            a, b = a[in_upper_triangle], b[in_upper_triangle]
            yield a + left.start, b + right.start, estimates[a, b] - margins[
                a, b
            ] >= threshold


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by a power of two so squaring cannot overflow."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _chunk_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(i, min(i + _CHUNK_ROWS, stop)) for i in range(start, stop, _CHUNK_ROWS)
    ]
