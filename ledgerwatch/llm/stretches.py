"""Find candidate duplicate segments in a corpus and assign each to a reference bucket.

A *window* is a fixed number of consecutive words. Its *anchor* is the short n-gram within it that
has the smallest fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows
have identical anchors and adjacent windows usually share one, so few anchors cover all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
)

from ledgerwatch.llm.frames import DOC_KEY_COLUMNS
from ledgerwatch.llm.tasks import slice_by_bytes
from ledgerwatch.llm.words import TokenizedTexts, concat_ranges, hash_ngrams
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.sources.scratch import snapshot

_ANCHOR_WORDS = 8

# Anchors more frequent than this are not selective enough, so their windows are hashed individually.
_FREQUENCY_TIER_BASE = 32

# Windows that first occur in the same block of this many words share a bucket key (`home`).
_BUCKET_KEY_WORDS = 512

FREQUENCY_TIER_EXPR = f"int(log({_FREQUENCY_TIER_BASE}, occurrences - 0.5))"
"""SQL for the order of magnitude of a segment's `occurrences`, which is constant within a bucket."""

_KEYED_SCHEMA = "id_key bigint, text_key bigint, first int, windows int, key bigint"
_SEGMENT_SCHEMA = (
    "id_key bigint, text_key bigint, first int,"
    " home bigint, is_reference boolean, occurrences bigint, passage binary"
)


def find_candidate_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the segments of consecutive windows that may also occur elsewhere.

    All occurrences of a repeated window fall in segments with the same bucket key (`home`), and at
    least two fall in segments flagged `is_reference`. No occurrence belongs to two segments. The
    size of a bucket's reference segments is bounded regardless of how often its windows occur.

    Args:
        texts: The document key columns and `text`.

    Returns:
        The document key columns, `first` (word offset), `home`, `is_reference`, `occurrences`
        (count of the segment's most frequent anchor or window) and `passage` (UTF-8).
    """
    extractor = _SegmentExtractor(window_words, min(_ANCHOR_WORDS, window_words))
    anchors = snapshot(
        _filter_repeated_keys(
            snapshot(texts.mapInArrow(extractor.anchors, _KEYED_SCHEMA))
        )
    )

    hot_anchor_docs = texts.join(
        _merge_adjacent_windows(
            anchors.filter(f"occurrences > {_FREQUENCY_TIER_BASE}"), []
        ),
        DOC_KEY_COLUMNS,
    )
    windows = _filter_repeated_keys(
        snapshot(hot_anchor_docs.mapInArrow(extractor.windows, _KEYED_SCHEMA))
    )
    rare_anchors = anchors.filter(f"occurrences <= {_FREQUENCY_TIER_BASE}").withColumn(
        "is_reference", lit(True)
    )
    runs_by_doc = snapshot(
        _merge_adjacent_windows(
            rare_anchors.unionByName(windows), ["home", "is_reference"]
        )
    )
    return texts.join(runs_by_doc, DOC_KEY_COLUMNS).mapInArrow(
        extractor.stretches, _SEGMENT_SCHEMA
    )


def _filter_repeated_keys(keyed_df: DataFrame) -> DataFrame:
    """Keep rows with a repeated key, flagging its first and last occurrences as references."""
    with_position = keyed_df.withColumn(
        "place", expr("shiftleft(text_key, 31) + first")
    )
    key_stats = with_position.groupBy("key").agg(
        count("*").alias("occurrences"),
        F.min("place").alias("earliest"),
        F.max("place").alias("latest"),
    )
    return lookup_join(
        with_position, snapshot(key_stats.filter("occurrences > 1")), ["key"], "inner"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "first",
        "windows",
        "occurrences",
        f"xxhash64(earliest div {_BUCKET_KEY_WORDS}, {FREQUENCY_TIER_EXPR}) AS home",
        "place IN (earliest, latest) AS is_reference",
    )


def _merge_adjacent_windows(rows: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge adjacent windows with equal `group_columns` into one `runs` array per document."""
    rows = rows.withColumn("traits", struct(lit(0), *group_columns))
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("first")
    is_adjacent = lag(expr("first + windows")).over(window_spec) >= col("first")
    continues_run = is_adjacent & (lag("traits").over(window_spec) == col("traits"))
    with_run_starts = rows.withColumn("opens", ~coalesce(continues_run, lit(False)))
    with_run_ids = with_run_starts.withColumn(
        "run", count_if("opens").over(window_spec)
    )
    runs = with_run_ids.groupBy(*DOC_KEY_COLUMNS, "run", *group_columns).agg(
        F.min("first").alias("first"),
        expr("max(first + windows) - min(first) AS windows"),
        F.max("occurrences").alias("occurrences"),
    )
    run_struct = struct("first", "windows", "occurrences", *group_columns)
    return runs.groupBy(*DOC_KEY_COLUMNS).agg(collect_list(run_struct).alias("runs"))


@dataclass(frozen=True)
class _SegmentExtractor:
    """Three `mapInArrow` passes over the text. Rows start with the document key and word offset."""

    window_words: int
    anchor_words: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per anchor, with the number of windows it covers."""
        for rows, words in _iter_word_batches(batches):
            counts = np.maximum(np.diff(words.bounds) - self.window_words + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            keys = hash_ngrams(words.fingerprints(), self.anchor_words)
            anchors = _sliding_window_argmin(
                keys, self.window_words - self.anchor_words + 1
            )[starts]
            change_points = np.flatnonzero(np.diff(anchors, prepend=-1))
            window_counts = np.diff(change_points, append=len(anchors)).astype(np.int32)
            anchor_keys = keys[anchors[change_points]]
            yield _build_record_batch(
                rows,
                words,
                starts[change_points],
                windows=window_counts,
                key=anchor_keys,
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per window in the input runs, keyed by a hash of all its words."""
        for rows, words in _iter_word_batches(batches):
            runs, run_starts = _flatten_runs(rows, words)
            starts = concat_ranges(run_starts, runs.field("windows").to_numpy())
            keys = hash_ngrams(words.fingerprints(), self.window_words)[starts]
            yield _build_record_batch(
                rows, words, starts, windows=np.ones(len(starts), np.int32), key=keys
            )

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one segment row per input run, including its text."""
        for rows, words in _iter_word_batches(batches):
            runs, run_starts = _flatten_runs(rows, words)
            run_stops = (
                run_starts + runs.field("windows").to_numpy() + self.window_words - 1
            )
            passages = pa.array(map(words.passage, run_starts, run_stops), pa.binary())
            run_columns = {
                name: runs.field(name)
                for name in ("home", "is_reference", "occurrences")
            }
            yield _build_record_batch(
                rows, words, run_starts, **run_columns, passage=passages
            )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], TokenizedTexts(batch["text"][row_slice])


def _flatten_runs(
    rows: pa.RecordBatch, words: TokenizedTexts
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened runs of all rows and each run's start index in `words`."""
    runs = rows["runs"].flatten()
    offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(rows["runs"]).to_numpy()
    )
    return runs, offsets + runs.field("first").to_numpy()


def _build_record_batch(
    rows: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    columns = {name: rows[name].take(doc_indices) for name in DOC_KEY_COLUMNS}
    columns["first"] = (starts - words.bounds[doc_indices]).astype(np.int32)
    return pa.record_batch({**columns, **extra_columns})


def _sliding_window_argmin(keys: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing only the upper 32 bits."""
    minima = (keys >> 32 << 32) | np.arange(len(keys))
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF
