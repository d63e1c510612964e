"""Locate the objects of a JSON array in a byte range that may start at any offset.

A range read in isolation has an unknown nesting depth and may or may not start inside a string.
Each range is therefore summarised for both cases, and a prefix scan over a file's summaries then
determines each `RangeStart` (Ge et al., "Speculative distributed CSV data parsing for big data
analytics", 2019, use the same approach for quotes in CSV). The range can then be split into
*items*: an object plus all bytes since the previous object, or the trailing bytes after the last.

Ranges arrive as chunks split just before closing braces, so no escape sequence or multi-byte
character spans two chunks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_NO_BRACE_DEPTH = 1 << 62


class RangeStart(NamedTuple):
    """The parser state at the start of a range, after `offset` bytes and `position` objects."""

    offset: int = 0
    position: int = 0
    in_string: bool = False
    depth: int = 0


class RangeSummary(NamedTuple):
    """How a range of `size` bytes changes the parser state. Depths are relative to its start.

    `lowest` is the minimum depth after any closing brace, and `at_lowest` is the number of closing
    braces that reach that depth.
    """

    size: int
    ends_in_string: bool
    depth: int
    lowest: int
    at_lowest: int


class _BraceScanner:
    def __init__(self, in_string: bool, depth: int):
        self.in_string, self.depth = in_string, depth

    def braces(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and resulting depth of each closing brace outside a string."""
        codes = np.frombuffer(
            chunk.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
        )
        quotes = np.flatnonzero(codes == ord('"'))
        brackets = np.flatnonzero(_DEPTH_DELTAS[codes])
        brackets = brackets[np.searchsorted(quotes, brackets) % 2 == self.in_string]
        depths = self.depth + np.cumsum(_DEPTH_DELTAS[codes[brackets]], dtype=np.int64)
        self.in_string ^= len(quotes) % 2 == 1
        self.depth = int(depths[-1]) if len(depths) else self.depth
        is_closing_brace = codes[brackets] == ord("}")
        return brackets[is_closing_brace] + 1, depths[is_closing_brace]


def summarise(chunks: Iterable[bytes]) -> list[RangeSummary]:
    """Return two summaries of a range: one if it starts outside a string, one if inside."""
    scanners = [_BraceScanner(False, 0), _BraceScanner(True, 0)]
    summaries = [
        RangeSummary(0, scanner.in_string, 0, _NO_BRACE_DEPTH, 0)
        for scanner in scanners
    ]
    for chunk in chunks:
        for index, (scanner, previous) in enumerate(zip(scanners, summaries)):
            _, depths = scanner.braces(chunk)
            min_depth = int(depths.min(initial=previous.lowest))
            count = int((depths == min_depth).sum()) + previous.at_lowest * (
                min_depth == previous.lowest
            )
            size = previous.size + len(chunk)
            summaries[index] = RangeSummary(
                size, scanner.in_string, scanner.depth, min_depth, count
            )
    return summaries


def compute_range_starts(
    range_summaries: Sequence[Sequence[RangeSummary]], file_size: int
) -> list[RangeStart] | None:
    """Return each range's start state, or None if the file cannot be an array of objects."""
    starts = [RangeStart()]
    for candidates in range_summaries:
        offset, position, in_string, depth = starts[-1]
        summary = candidates[in_string]
        if depth + summary.lowest < 1:
            return None
        position += summary.at_lowest if depth + summary.lowest == 1 else 0
        starts.append(
            RangeStart(
                offset + summary.size,
                position,
                summary.ends_in_string,
                depth + summary.depth,
            )
        )
    end_state = starts.pop()
    return (
        starts
        if (end_state.offset, end_state.in_string, end_state.depth)
        == (file_size, False, 0)
        else None
    )


def items(
    chunks: Iterable[bytes], start: RangeStart, file_size: int
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield (position, bytes, is_complete) for each item that overlaps the range."""
    scanner = _BraceScanner(start.in_string, start.depth)
    offset = start.offset
    position = start.position
    pending, is_complete = [], offset == 0
    for chunk in chunks:
        offset += len(chunk)
        ends, depths = scanner.braces(chunk)
        consumed = 0
        for end in ends[depths == 1].tolist():
            yield position, b"".join([*pending, chunk[consumed:end]]), is_complete
            position = position + 1
            pending = []
            is_complete = True
            consumed = end
        pending.append(chunk[consumed:])
    yield position, b"".join(pending), is_complete and offset == file_size
