"""Remove long repeated passages by matching documents against suffix automata."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr, length, pmod

from ledgerwatch.llm.frames import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    pack_columns,
    unpack_columns,
    to_isolated_session,
)
from ledgerwatch.llm.stretches import FREQUENCY_TIER_EXPR, find_candidate_segments
from ledgerwatch.llm.suffix_automaton import SuffixAutomaton
from ledgerwatch.llm.tasks import split_leading_rows, map_groups, slice_by_bytes
from ledgerwatch.llm.words import TokenizedTexts
from ledgerwatch.operators.joins import union_all
from ledgerwatch.session import rebind_to_session
from ledgerwatch.sources.scratch import snapshot

# Frequent passages are salted to limit skew, with about this many occurrences per salt (`lane`).
_LANE_OCCURRENCES = 4096

_SPAN_SCHEMA = "id_key bigint, text_key bigint, first int, stop int"
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<first:int,stop:int>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_bytes: int = 1 << 19,
    broadcast_bytes: int = 1 << 23,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs at another position.

    All occurrences are removed, both across and within documents. Repeats are always detected
    against the original input.

    Candidate passages form the reference text, which is split into shards with one suffix
    automaton each. Documents are streamed through the automata to compute matching statistics,
    and maximal spans that meet the length threshold are removed. Fingerprints determine in advance
    which shard can match each document segment, so a segment is checked against only one automaton.

    Every input row produces an output row, regardless of `doc_id`. Duplicate rows count as repeats
    of each other. A null text has no words and stays null, long texts are not truncated, and empty
    input gives an empty result.

    Args:
        docs: `doc_id` and `text`; other columns are passed through.
        shard_bytes: Approximate size of the reference text per automaton.
        broadcast_bytes: Limit on the measured reference text whose automata are broadcast, most
            frequent passages first. Each remaining shard is sent only to the tasks that need it.

    Returns:
        The input rows with the remaining `text`, plus `n_words` (before removal), `n_removed` and
        `removed_spans` (zero-based word offsets, `stop` exclusive). These overwrite any input
        columns of the same name.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    texts = to_isolated_session(docs.select(*build_doc_keys(), "text"))
    segments = snapshot(find_candidate_segments(texts, min_words))
    spans = _match_segments(segments, min_words, shard_bytes, broadcast_bytes).groupBy(
        *DOC_KEY_COLUMNS
    )
    spans = snapshot(
        spans.agg(expr("sort_array(collect_set(struct(first, stop))) AS spans"))
    )

    docs_with_spans = pack_columns(docs, *build_doc_keys()).join(
        rebind_to_session(docs.sparkSession, spans), DOC_KEY_COLUMNS, "left"
    )
    result = arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)("original.text", "spans")
    output_columns = ["text", "n_words", "n_removed", "removed_spans"]
    return unpack_columns(
        docs_with_spans, {name: result[name] for name in output_columns}
    )


def _match_segments(
    segments: DataFrame, min_words: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Find the repeated spans in all segments, giving frequent passages priority for broadcast."""
    tier = expr(FREQUENCY_TIER_EXPR)
    reference_sizes = (
        segments.filter("is_reference").groupBy(tier).agg(F.sum(length("passage")))
    )
    bytes_by_tier = dict(sorted(reference_sizes.collect(), reverse=True))
    broadcast_tier_count = sum(
        total <= broadcast_bytes for total in accumulate(bytes_by_tier.values())
    )

    def assign_shards(tiers: list[int]) -> DataFrame:
        shard_count = max(
            1, math.ceil(sum(bytes_by_tier[tier_id] for tier_id in tiers) / shard_bytes)
        )
        return segments.filter(tier.isin(tiers)).withColumn(
            "shard", pmod("home", shard_count)
        )

    broadcast_tiers = list(bytes_by_tier)[:broadcast_tier_count]
    shuffle_tiers = list(bytes_by_tier)[broadcast_tier_count:]
    span_dfs = [_match_by_broadcast(assign_shards(broadcast_tiers), min_words)]
    if shuffle_tiers:
        span_dfs.append(
            _match_by_salted_shuffle(assign_shards(shuffle_tiers), min_words)
        )
    return union_all(span_dfs)


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    """Build the automata on executors, then broadcast them to match segments without a shuffle."""

    def build_automaton(rows: Iterator[Any]) -> Iterator[tuple[int, bytes]]:
        rows = list(rows)
        yield rows[0].shard, SuffixAutomaton.of(row.passage for row in rows).to_bytes()

    sc = segments.sparkSession.sparkContext
    reference = segments.filter("is_reference").select("shard", "passage")
    shards = reference.repartition(sc.defaultParallelism, "shard")
    automata_df = map_groups(
        shards, ["shard"], build_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = sc.broadcast(
        {shard: bytes(data) for shard, data in automata_df.collect()}
    )

    def match_group(rows: Iterator[Any]) -> Iterator[tuple[int, int, int, int]]:
        first_row = next(rows)
        automaton = SuffixAutomaton.from_bytes(
            broadcast_automata.value[first_row.shard]
        )
        return _iter_matched_spans(automaton, chain([first_row], rows), min_words)

    return map_groups(segments, ["shard"], match_group, _SPAN_SCHEMA)


def _match_by_salted_shuffle(segments: DataFrame, min_words: int) -> DataFrame:
    """Match segments by shuffling on shard and salt, replicating reference rows for each salt."""

    def match_group(rows: Iterator[Any]) -> Iterator[tuple[int, int, int, int]]:
        reference_rows, probe_rows = split_leading_rows(rows, "is_reference")
        automaton = SuffixAutomaton.of(row.passage for row in reference_rows)
        reference_probes = reference_rows if reference_rows[0].lane == 0 else []
        return _iter_matched_spans(
            automaton, chain(reference_probes, probe_rows), min_words
        )

    salt_count_expr = f"1 + occurrences div {_LANE_OCCURRENCES}"
    salt = expr(
        f"if(is_reference, 0, pmod(xxhash64(text_key, first), {salt_count_expr}))"
    )
    salted = segments.withColumn("lane", salt)
    extra_salts = snapshot(salted.filter("lane > 0").select("shard", "lane").distinct())
    replicas = segments.filter("is_reference").join(extra_salts, "shard")
    partitioned = salted.unionByName(replicas).repartition("shard", "lane")
    return map_groups(
        partitioned,
        ["shard", "lane"],
        match_group,
        _SPAN_SCHEMA,
        [desc("is_reference")],
    )


def _iter_matched_spans(
    automaton: SuffixAutomaton, segments: Iterable[Any], min_words: int
) -> Iterator[tuple[int, int, int, int]]:
    for row in segments:
        for first, stop in automaton.maximal_spans(row.passage.split(), min_words):
            yield row.id_key, row.text_key, row.first + first, row.first + stop


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted word spans, and the whitespace following each, from every text."""
    remaining_texts = []
    word_counts = []
    removed_counts = []
    merged_spans = []
    for row_slice in slice_by_bytes(texts):
        words = TokenizedTexts(texts[row_slice])
        encoded = texts[row_slice].cast(pa.large_binary()).to_pylist()
        for i, doc_spans in enumerate(spans[row_slice].to_pylist()):
            start, end = words.bounds[i : i + 2].tolist()
            merged = _merged(doc_spans or [])
            remaining_texts.append(
                _join_remaining_text(words, start, end, merged)
                if merged
                else encoded[i]
            )
            word_counts.append(end - start)
            removed_counts.append(sum(stop - first for first, stop in merged))
            merged_spans.append(merged)
    columns = {
        "text": pa.array(remaining_texts, pa.string()),
        "n_words": pa.array(word_counts, pa.int64()),
        "n_removed": pa.array(removed_counts, pa.int64()),
        "removed_spans": pa.array(merged_spans, spans.type),
    }
    return pa.StructArray.from_arrays(columns.values(), names=list(columns))


def _merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["first"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["first"], span["stop"]))
    return merged


def _join_remaining_text(
    words: TokenizedTexts, start: int, end: int, spans: list[tuple[int, int]]
) -> bytes:
    parts, cursor = [], start
    for first, stop in spans:
        parts.append(words.data[words.starts[cursor] : words.starts[start + first]])
        cursor = start + stop
    if cursor < end:
        parts.append(words.passage(cursor, end))
    return b"".join(parts).rstrip()
