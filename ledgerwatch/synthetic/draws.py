"""Deterministic random sampling as SQL expressions over a row number.

Each value is a hash of the seed, a label and the row number. Rows are therefore reproducible
across partitionings and retries, and a child row can derive its parent's id without a join.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate, permutations

_FRESH_ID_INTERVAL = 20
_FREE_PICKS = 4
_CHILD_COUNTS = (1, 2, 3)


@dataclass(frozen=True)
class RandomSampler:
    """Builds SQL expressions that draw independent uniform samples for the rows of one table."""

    seed: int
    table: str

    def below(self, label: str, bound: int | str, row: str = "seq") -> str:
        """Return a SQL expression for a random integer in [0, bound)."""
        salt = random.Random(f"{self.seed} {self.table} {label}").getrandbits(63)
        return f"pmod(xxhash64({salt}L, bigint({row})), {bound})"

    def choice(self, label: str, options: Sequence[str]) -> str:
        literals = ", ".join(f"'{option}'" for option in options)
        return f"array({literals})[int({self.below(label, len(options))})]"

    def digits(self, label: str, length: int) -> str:
        return f"lpad(string({self.below(label, 10**length)}), {length}, '0')"

    def money(self, label: str, low: int, high: int) -> str:
        cents = self.below(label, 100 * (high - low) + 1)
        return f"CAST({low} + {cents} * 0.01 AS decimal(15,2))"

    def time_before(self, label: str, end: datetime, days: int) -> str:
        seconds = self.below(label, days * 24 * 60 * 60)
        return f"TIMESTAMP_NTZ '{end.isoformat()}' - INTERVAL 1 SECOND * {seconds}"


@dataclass(frozen=True)
class IdGenerator:
    """Generates ids for a table in which some rows reuse the id of an earlier row.

    Attributes:
        low, high: The id range, which is widened if the table needs more ids.
        max_rows: An upper bound on the table's row count.
    """

    draws: RandomSampler
    reuse_percent: int
    low: int
    high: int
    max_rows: int

    def is_fresh(self, row: str) -> str:
        """Return a SQL predicate that is true if the row gets a new id.

        Every 20th row always does, so the other rows' reuse probability is scaled up to compensate.
        """
        sample = self.draws.below("reuse", 100 - 100 // _FRESH_ID_INTERVAL, row)
        return (
            f"(({row}) % {_FRESH_ID_INTERVAL} = 0 OR {sample} >= {self.reuse_percent})"
        )

    def origin(self, row: str) -> str:
        """Return a SQL expression for the number of the first row with this row's id.

        That is the row itself if it is fresh, otherwise a random earlier fresh row. If a few
        samples of all earlier rows find none, fall back to one of the rows that are always fresh.
        """
        candidates = [
            self.draws.below(f"origin {n}", row, row) for n in range(_FREE_PICKS)
        ]
        branches = " ".join(
            f"WHEN {self.is_fresh(candidate)} THEN {candidate}"
            for candidate in [row, *candidates]
        )
        fallback = self.draws.below(
            "sure origin", f"({row}) DIV {_FRESH_ID_INTERVAL} + 1", row
        )
        return f"CASE {branches} ELSE {_FRESH_ID_INTERVAL} * {fallback} END"

    def of_origin(self, origin_row: str) -> str:
        """Return a SQL expression for the id of a fresh row.

        The stride is coprime with the range size, so it visits each id in the range exactly once.
        """
        range_size = max(self.high - self.low + 1, 10 * self.max_rows)
        rng = random.Random(f"{self.draws.seed} {self.draws.table} ids")
        stride = rng.randrange(1, min(range_size, 2**62 // (self.max_rows + 1)))
        while math.gcd(stride, range_size) != 1:
            stride += 1
        return f"{self.low} + (({origin_row}) * {stride}L + {rng.randrange(range_size)}L) % {range_size}L"

    def of(self, row: str) -> str:
        return self.of_origin(self.origin(row))


@dataclass(frozen=True)
class ParentChildMapping:
    """Assigns each parent row one, two or three consecutive child rows, with equal probability.

    Each group of three parents shares six children, with the counts in a random order. A parent's
    first child can therefore be computed without a running count of all earlier children.
    """

    draws: RandomSampler

    def first_child(self, parent: int | str) -> str:
        group = f"({parent}) DIV 3"
        return f"({group} * 6 + {self._starts(group)}[int(({parent}) % 3)])"

    def parent_of(self, child: str) -> str:
        child_offsets = self._starts(f"{child} DIV 6")
        parent_offset = " + ".join(
            f"int({child} % 6 >= {child_offsets}[{index}])" for index in (1, 2)
        )
        return f"({child} DIV 6 * 3 + {parent_offset})"

    def any_child(self, parent: str, sampler: RandomSampler) -> str:
        start = self.first_child(parent)
        end = self.first_child(f"{parent} + 1")
        return f"{start} + {sampler.below('child', f'{end} - {start}')}"

    def _starts(self, group: str) -> str:
        layouts = [
            tuple(accumulate(counts[:2], initial=0))
            for counts in permutations(_CHILD_COUNTS)
        ]
        literals = ", ".join(f"array{offsets}" for offsets in layouts)
        return (
            f"array({literals})[int({self.draws.below('family', len(layouts), group)})]"
        )
