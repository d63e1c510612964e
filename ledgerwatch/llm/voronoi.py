"""Exact set similarity join under the Jaccard distance, using Voronoi partitioning.

Pivots partition a region into Voronoi cells. Sets near a boundary are replicated to neighbouring
cells as required by the triangle inequality, and each cell is joined recursively (Jacox and
Samet, "Metric space similarity joins", 2008). `metric_join` splits regions in Spark until each
fits in a task, which then continues the recursion in memory.

Each set carries exclusion tags called *marks*. Two sets that share a mark are not compared,
because that pair is handled elsewhere. This ensures every edge is counted exactly once.
Caller-supplied marks must be non-negative.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from ledgerwatch.llm.links import EdgeAccumulator
from ledgerwatch.llm.tasks import split_leading_rows

_CELL_RADIUS = 0.5
PIVOT_CANDIDATES = 32
_MAX_LEAF_SETS = 8
_CHUNK_SETS = 1024
_BLOCK_ELEMENTS = 4096
_FLOAT_TOLERANCE = 1e-9

# Split a region again only if the previous split left at most this fraction of candidate pairs.
MAX_SPLIT_RATIO = 0.9


class Member(NamedTuple):
    """A set in a region, with its index in the task's input rows."""

    position: int
    elements: np.ndarray
    marks: tuple[int, ...]


class CellAssignment(NamedTuple):
    """A member's assignment to its home cell or, as a replica, to a neighbouring cell."""

    cell: int
    member: Member
    is_home: bool
    in_core: bool


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join that links sets with a Jaccard similarity of at least `percent` percent.

    Attributes:
        count_links: Whether edge counts must be exact. Sets close to a pivot (its *core*) are
            never compared with each other. Within half the distance threshold they form a clique
            by the triangle inequality; within the full threshold they are at least connected.
        task_elements: Approximate number of set elements a task holds in memory at once.
    """

    percent: int
    count_links: bool
    task_elements: int

    def pivots(self, candidates: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Greedily select the most central candidates that lie outside each other's cells."""
        distances = jaccard_distances(candidates, candidates)
        selected: list[int] = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[candidate, selected] > _CELL_RADIUS).all():
                selected.append(candidate)
        return [candidates[index] for index in selected]

    def place(
        self, members: Sequence[Member], pivots: Sequence[np.ndarray], depth: int
    ) -> Iterator[CellAssignment]:
        """Assign each member to its nearest pivot's cell and replicate it to nearby earlier cells.

        Members far from all pivots share a final outlier cell. If x is in the cell of pivot p and
        y is within the distance threshold r of x, then y is at most r beyond that cell's radius,
        and p is at most 2r further from y than y's own pivot is. So y is replicated only to cells
        that satisfy both bounds.
        """
        max_distance = 1 - self.percent / 100
        core_radius = (
            max_distance / 2 if self.count_links else max_distance
        ) - _FLOAT_TOLERANCE
        replica_mark = -2 * depth - 1
        core_mark = -2 * depth - 2
        pivot_distances = jaccard_distances(
            [member.elements for member in members], pivots
        )
        for member, distances in zip(members, pivot_distances.tolist()):
            min_distance = min(distances)
            home_cell = (
                distances.index(min_distance)
                if min_distance <= _CELL_RADIUS
                else len(pivots)
            )
            in_core = (
                home_cell < len(pivots)
                and min_distance <= core_radius
                and not member.marks
            )
            home_member = member._replace(marks=(core_mark,)) if in_core else member
            yield CellAssignment(home_cell, home_member, True, in_core)

            replication_radius = (
                min(min_distance + 2 * max_distance, _CELL_RADIUS + max_distance)
                + _FLOAT_TOLERANCE
            )
            replica = member._replace(marks=(*member.marks, replica_mark))
            for cell in range(home_cell):
                if distances[cell] <= replication_radius:
                    yield CellAssignment(cell, replica, False, False)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute pairwise intersection sizes between two lists of sets, or within one list.

    Multiplies incidence matrices restricted to the elements present on both sides. For a single
    list, only the strict upper triangle is filled.
    """
    sets = [*left, *(right or [])]
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    left_counts = np.bincount(codes[set_ids < len(left)], minlength=len(counts))
    is_shared = (
        counts > 1 if right is None else (left_counts > 0) & (left_counts < counts)
    )
    set_ids = set_ids[is_shared[codes]]
    codes = codes[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes]
    column_count = int(is_shared.sum())

    right_start = 0 if right is None else len(left)
    sizes = np.zeros((len(left), len(sets) - right_start), np.int64)
    for start in range(0, column_count, _BLOCK_ELEMENTS):
        in_block = (columns >= start) & (columns < start + _BLOCK_ELEMENTS)
        incidence = np.zeros(
            (len(sets), min(_BLOCK_ELEMENTS, column_count - start)), np.float32
        )
        incidence[set_ids[in_block], columns[in_block] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[right_start:].T).astype(np.int64)
    return np.triu(sizes, 1) if right is None else sizes


def jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise Jaccard distances between two lists of non-empty sets."""
    overlap = intersection_sizes(left, right)
    return 1 - overlap / (_pairwise_size_sums(left, right) - overlap)


def _pairwise_size_sums(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    return np.add.outer(list(map(len, left)), list(map(len, right)))


def _rows_to_members(rows: Sequence[Any]) -> list[Member]:
    return [
        Member(i, row.elements, tuple(row.marks.tolist())) for i, row in enumerate(rows)
    ]


def _split_into_blocks(members: Sequence[Member]) -> list[Sequence[Member]]:
    return [
        members[start : start + _CHUNK_SETS]
        for start in range(0, len(members), _CHUNK_SETS)
    ]


def split_lane(join: MetricJoin, rows: Iterator[Any]) -> Iterator[tuple]:
    """Stream part of a region into Voronoi cells. The pivot candidate rows must come first."""
    candidates, rows = split_leading_rows(rows, "is_candidate")
    region = candidates[0].region
    pivots = join.pivots([row.elements for row in candidates])
    while block := list(islice(rows, _CHUNK_SETS)):
        for cell, member, *flags in join.place(
            _rows_to_members(block), pivots, region.count("/")
        ):
            row = block[member.position]
            yield f"{region}/{cell}", row.node, row.copies, *member[1:], region, *flags


def join_region(
    join: MetricJoin, rows: Iterator[Any]
) -> Iterator[tuple[int, int, int]]:
    """Self-join a region in memory, splitting it recursively while that prunes enough pairs."""
    rows = list(rows)
    accumulator = EdgeAccumulator(
        [row.node for row in rows], [row.copies for row in rows]
    )
    stack = [(_rows_to_members(rows), rows[0].region.count("/"), True)]
    while stack:
        members, depth, should_split = stack.pop()
        unmarked, marked = _split_by_most_common_mark(members)
        if len(unmarked) <= _MAX_LEAF_SETS or not should_split:
            _record_similar_pairs(join.percent, accumulator, unmarked)
            _record_similar_pairs(join.percent, accumulator, unmarked, marked)
            continue

        stride = -(-len(members) // PIVOT_CANDIDATES)
        pivots = join.pivots([member.elements for member in members[::stride]])
        cells = defaultdict(list)
        for block in _split_into_blocks(members):
            for assignment in join.place(block, pivots, depth):
                cells[assignment.cell].append(assignment)
        split_ratio = sum(len(cell) ** 2 for cell in cells.values()) / len(members) ** 2
        for cell in cells.values():
            accumulator.add_clique(
                np.array([a.member.position for a in cell if a.in_core], np.int64)
            )
            stack.append(
                ([a.member for a in cell], depth + 1, split_ratio <= MAX_SPLIT_RATIO)
            )
    return accumulator.rows()


def join_tile(join: MetricJoin, rows: Iterator[Any]) -> Iterator[tuple[int, int, int]]:
    """Join one block of a dense region with another block, or with itself."""
    rows = list(rows)
    accumulator = EdgeAccumulator(
        [row.node for row in rows], [row.copies for row in rows]
    )
    blocks = defaultdict(list)
    for row, member in zip(rows, _rows_to_members(rows)):
        blocks[row.block].append(member)
    low, high = rows[0].low, rows[0].high
    _record_similar_pairs(
        join.percent, accumulator, blocks[low], None if low == high else blocks[high]
    )
    return accumulator.rows()


def _split_by_most_common_mark(
    members: Sequence[Member],
) -> tuple[list[Member], list[Member]]:
    """Split members into those without and those with the most common mark."""
    counts = Counter(mark for member in members for mark in member.marks)
    top_mark = max(counts, key=counts.get, default=None)
    return [m for m in members if top_mark not in m.marks], [
        m for m in members if top_mark in m.marks
    ]


def _record_similar_pairs(
    percent: int,
    accumulator: EdgeAccumulator,
    left: Sequence[Member],
    right: Sequence[Member] | None = None,
) -> None:
    """Record the similar pairs that share no mark, between two lists of members or within one."""
    left_blocks = _split_into_blocks(left)
    for i, block in enumerate(left_blocks):
        for other_block in (
            left_blocks[i:] if right is None else _split_into_blocks(right)
        ):
            sides = [block] if other_block is block else [block, other_block]
            sets = [[member.elements for member in side] for side in sides]
            marks = [
                [np.array(member.marks, np.int64) for member in side] for side in sides
            ]
            overlap = intersection_sizes(*sets)
            is_similar = 100 * overlap >= percent * (
                _pairwise_size_sums(sets[0], sets[-1]) - overlap
            )
            left_idx, right_idx = np.nonzero(
                is_similar & (intersection_sizes(*marks) == 0)
            )
            positions = [
                np.array([member.position for member in side]) for side in sides
            ]
            accumulator.add_pairs(positions[0][left_idx], positions[-1][right_idx])
