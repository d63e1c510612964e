"""A bidirectional FM-index over a word list, with search for words at edit distance 1.

Words are separated by delimiters. A pattern is represented by its suffix array intervals in both
the text and the reversed text, so it can be extended in either direction (Lam et al.,
"High throughput short read alignment via bi-directional BWT", 2009). All operations are
vectorized over arrays of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerwatch.llm.words import concat_ranges

DELIMITER = 0


class MatchIntervals(NamedTuple):
    """Suffix array intervals of length `size`, starting at `rank` and (reversed) `mirror_rank`.

    `owner` maps each interval back to the caller's pattern, since empty intervals are dropped.
    """

    owner: np.ndarray
    rank: np.ndarray
    mirror_rank: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> MatchIntervals:
        return MatchIntervals(*(column[selector] for column in self))

    def mirrored(self) -> MatchIntervals:
        return MatchIntervals(self.owner, self.mirror_rank, self.rank, self.size)

    def plus(self, other: MatchIntervals) -> MatchIntervals:
        return MatchIntervals(*map(np.concatenate, zip(self, other)))


class BurrowsWheelerTransform:
    """The BWT (the symbol preceding each sorted suffix), stored as a wavelet matrix.

    Descending the bit levels narrows an interval to the suffixes preceded by a given symbol. The
    reverse interval's start advances by the number of smaller symbols in the original interval.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._levels = []
        for bit in reversed(range(max(1, (len(counts) - 1).bit_length()))):
            is_zero = (symbols >> bit) & 1 == 0
            self._levels.append(
                (bit, np.append(0, np.cumsum(is_zero)).astype(np.int32))
            )
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Equal symbols are now contiguous; the shifts map each run to its suffix array range.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shifts = np.cumsum(counts) - counts
        self._shifts[symbols[run_starts]] -= run_starts

    def prepend(self, matches: MatchIntervals, symbols: np.ndarray) -> MatchIntervals:
        """Prepend one symbol to each pattern, dropping patterns that no longer match."""
        owner, start, mirror_rank, size = matches
        for bit, zero_counts in self._levels:
            is_one = (symbols >> bit) & 1 == 1
            zeros_before = zero_counts[start]
            zeros_inside = zero_counts[start + size] - zeros_before
            start = np.where(
                is_one, zero_counts[-1] + start - zeros_before, zeros_before
            )
            size = np.where(is_one, size - zeros_inside, zeros_inside)
            mirror_rank = mirror_rank + zeros_inside * is_one
        return MatchIntervals(
            owner, start + self._shifts[symbols], mirror_rank, size
        ).take(size > 0)

    def prepend_any(self, matches: MatchIntervals) -> tuple[MatchIntervals, np.ndarray]:
        """Return all matching one-symbol left extensions and the symbol prepended to each."""
        symbols = np.zeros(len(matches.owner), np.int64)
        for bit, zero_counts in self._levels:
            owner, start, mirror_rank, size = matches
            zeros_before = zero_counts[start]
            zeros_inside = zero_counts[start + size] - zeros_before
            ones = MatchIntervals(
                owner,
                zero_counts[-1] + start - zeros_before,
                mirror_rank + zeros_inside,
                size - zeros_inside,
            )
            matches = MatchIntervals(
                owner, zeros_before, mirror_rank, zeros_inside
            ).plus(ones)
            symbols = np.concatenate([symbols, symbols | 1 << bit])[matches.size > 0]
            matches = matches.take(matches.size > 0)
        return matches._replace(rank=matches.rank + self._shifts[symbols]), symbols


class FMIndex:
    """An index over a non-empty list of distinct words. A word's ID is its position in the list."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(self.lengths + 1)
        self._starts = ends - self.lengths
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        alphabet = np.cumsum(np.bincount(code_points, minlength=1) > 0)
        self._text = np.full(ends[-1] + 1, DELIMITER, np.int32)
        self._text[concat_ranges(self._starts, self.lengths)] = alphabet[code_points]

        # Each word wraps around to its own delimiter, so suffix comparisons never cross words.
        next_pos = np.arange(1, ends[-1] + 1)
        prev_pos = np.arange(-1, ends[-1] - 1)
        next_pos[ends - 1], prev_pos[self._starts - 1] = self._starts - 1, ends - 1
        suffixes = _build_suffix_array(self._text[:-1], next_pos)
        self._leftward = BurrowsWheelerTransform(self._text[prev_pos[suffixes]])
        reverse_suffixes = _build_suffix_array(self._text[:-1], prev_pos)
        self._rightward = BurrowsWheelerTransform(
            self._text[next_pos[reverse_suffixes]]
        )
        self._word_by_rank = np.searchsorted(self._starts, suffixes[: len(words)])

    def symbols(self, word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each word's symbol at the given position; -1 and its length give the delimiter."""
        return self._text[self._starts[word_ids] + positions]

    def delimiters(self, count: int) -> MatchIntervals:
        """Return `count` delimiter-only patterns to start a search in either direction."""
        start_ranks = np.zeros(count, np.int64)
        return MatchIntervals(
            np.arange(count), start_ranks, start_ranks, start_ranks + len(self.lengths)
        )

    def extend(
        self, matches: MatchIntervals, symbols: np.ndarray, rightward: bool
    ) -> MatchIntervals:
        """Extend each pattern by one symbol, dropping patterns that no longer match."""
        if rightward:
            return self._rightward.prepend(matches.mirrored(), symbols).mirrored()
        return self._leftward.prepend(matches, symbols)

    def extend_by_any(
        self, matches: MatchIntervals, rightward: bool
    ) -> tuple[MatchIntervals, np.ndarray]:
        """Return all matching one-symbol extensions and the symbol added to each."""
        if rightward:
            extended, symbols = self._rightward.prepend_any(matches.mirrored())
            return extended.mirrored(), symbols
        return self._leftward.prepend_any(matches)

    def words_of(self, matches: MatchIntervals) -> np.ndarray:
        """Return the word IDs for patterns that have a delimiter at both ends."""
        return self._word_by_rank[matches.rank]


def find_single_edit_matches(
    index: FMIndex,
    word_ids: np.ndarray,
    edit_start: np.ndarray,
    edit_stop: np.ndarray,
    rightward: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Find indexed words that are one substitution or deletion away from the query words.

    Each query is matched exactly from one end up to the range [`edit_start`, `edit_stop`), then
    extended across that range with one edit. Only the first character in a run of equal
    characters can be deleted, so disjoint ranges never return the same match.

    Returns:
        The query word ID and the matched word ID for each hit.
    """
    lengths = index.lengths[word_ids]

    def get_positions(matches: MatchIntervals, step: int) -> np.ndarray:
        from_right = lengths[matches.owner] - 1 - step
        return np.full_like(from_right, step) if rightward else from_right

    def get_symbols(matches: MatchIntervals, step: int, shift: int = 0) -> np.ndarray:
        return index.symbols(
            word_ids[matches.owner], get_positions(matches, step) + shift
        )

    exact, step = index.delimiters(len(word_ids)), 0
    hits = edited = exact.take(slice(0))
    while exact.owner.size or edited.owner.size:
        if edited.owner.size:
            edited = index.extend(edited, get_symbols(edited, step), rightward)
            is_complete = lengths[edited.owner] == step
            if is_complete.any():
                hits = hits.plus(edited.take(is_complete))
                edited = edited.take(~is_complete)
        if exact.owner.size:
            is_before = get_positions(exact, step) < edit_start[exact.owner]
            is_after = get_positions(exact, step) >= edit_stop[exact.owner]
            editable = exact.take(~is_before & ~is_after)
            if editable.owner.size:
                extended, symbols = index.extend_by_any(editable, rightward)
                substitutions = extended.take(
                    (symbols != DELIMITER) & (symbols != get_symbols(extended, step))
                )
                deletions = editable.take(
                    get_symbols(editable, step) != get_symbols(editable, step, shift=-1)
                )
                edited = edited.plus(substitutions).plus(deletions)
            exact = exact.take(~is_after if rightward else ~is_before)
            exact = index.extend(exact, get_symbols(exact, step), rightward)
        step += 1
    return word_ids[hits.owner], index.words_of(hits)


def _build_suffix_array(text: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, repeating until all ranks are distinct."""
    keys = text.astype(np.int64)
    radix = max(2, int(text.max()) + 1)
    while True:
        while radix**2 < 2**63:
            keys = keys * radix + keys[next_pos]
            next_pos = next_pos[next_pos]
            radix = radix**2
        order = np.argsort(keys)
        keys[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) > 0)
        radix = int(keys[order[-1]]) + 1
        if radix == len(text):
            return order
