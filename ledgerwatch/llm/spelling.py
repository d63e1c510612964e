"""Group the spelling variants in a vocabulary under their most frequent forms.

Two words are *neighbours* if they differ by one inserted, deleted or substituted code point. The
edit falls in one half of the longer word, so each word runs two searches: one matches the left half
exactly and allows one edit in the right half, and the other does the reverse (Kucherov, Salikhov
and Tsur, "Approximate string matching using a bidirectional index", 2014).

A search can only find words that share its exact-match part, which serves as the blocking key.
Words are sharded by that key and each shard is indexed independently, so no task has to hold the
whole vocabulary and each search reads only one shard.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from ledgerwatch.llm.fm_index import FMIndex, find_single_edit_matches
from ledgerwatch.operators.joins import lookup_join, union_all
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot

LETTERS = r"A-Za-zÀ-ÿ"

SHARD_LETTERS = 500_000
"""Target number of letters per index shard. Each letter takes roughly 150 bytes of memory."""

_MIN_SHARD_LETTERS = 50_000
_NEIGHBOUR_COUNT_SCHEMA = "word string, n_near bigint, best string, best_n bigint"

# A search for a query word of `length` letters allows one edit in the range [first, stop).
_BISECT_EXPR = """inline(array(
    struct(first, int((first + stop) div 2) AS stop),
    struct(int((first + stop) div 2) AS first, stop)))"""
_BLOCKING_KEY_EXPR = (
    "xxhash64(length, first, stop, left(word, first), right(word, length - stop))"
)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` letters.

    Only A to Z are lowercased. Null and empty texts produce no rows, long texts are not truncated,
    and duplicate rows are not removed. Other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"[{LETTERS}]{{{max(1, min_length)},}}"), 0)
    token = col("run")
    # `lower` is much faster but also changes accented capitals, so use it only for ASCII tokens.
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    shard_letters: int = SHARD_LETTERS,
) -> DataFrame:
    """Count each distinct `word` and map spelling variants to their preferred form.

    Each input row is one occurrence. Null and empty words are dropped, long words are not
    truncated, other columns are ignored, and empty input gives an empty result.

    Args:
        min_length, min_count: Shorter or rarer words are excluded from the vocabulary.
        ratio: Minimum ratio of a form's count to its variant's count. Must be greater than 1.
        shard_letters: Target number of letters per index shard. Does not affect the result.

    Returns:
        One row per `word`, with its count `n` and neighbour count `n_near`. `form` is the most
        frequent neighbour (ties broken by code point order) and `form_n` is its count; both are
        null if it does not meet `ratio`. `root` is the last word in the chain of forms.
    """
    if ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(1, min_length)
    )
    counts = eligible_words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = snapshot(counts.filter(col("n") >= min_count))

    top_neighbour = F.min(
        when(isnotnull("best"), struct((-col("best_n")).alias("lack"), "best"))
    )
    meets_ratio = -top_neighbour.lack >= lit(ratio) * F.max("n")
    word_stats = snapshot(
        union_all([vocabulary, _count_neighbours(vocabulary, shard_letters)])
        .groupBy("word")
        .agg(
            when(meets_ratio, top_neighbour.best).alias("form"),
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            when(meets_ratio, -top_neighbour.lack).alias("form_n"),
        )
    )
    variants = word_stats.filter("form IS NOT NULL")
    resolved_variants = lookup_join(variants, _resolve_root_forms(variants), ["form"])
    return union_all([word_stats.filter("form IS NULL"), resolved_variants]).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def build_search_keys(vocabulary: DataFrame, shard_letters: int) -> DataFrame:
    """Return one row per word and search in which it is the query or a possible match.

    `meeting` is the blocking key: words that share it are identical outside the edit range. If a
    block is too large for a shard, its edit range is bisected again, down to a single letter if
    necessary. At that point the alphabet size bounds the block size.
    """
    lengths_expr = "explode(array(length(word), length(word) + 1)) AS length"
    pending = vocabulary.selectExpr("word", "n", lengths_expr).selectExpr(
        "*", "0 first", "length stop"
    )
    completed = []
    while True:
        halves = pending.selectExpr("word", "n", "length", _BISECT_EXPR).filter(
            "first < stop"
        )
        halves = halves.withColumn("meeting", expr(_BLOCKING_KEY_EXPR))
        block_sizes = halves.filter("stop - first > 1").groupBy("meeting")
        block_sizes = block_sizes.agg(expr("sum(length) - max(length) AS letters"))
        oversized, oversized_count = snapshot_with_count(
            block_sizes.filter(col("letters") > shard_letters)
        )
        if not oversized_count:
            return union_all([*completed, halves])
        completed.append(lookup_join(halves, oversized, ["meeting"], "left_anti"))
        pending = snapshot(lookup_join(halves, oversized, ["meeting"], "left_semi"))


def _count_neighbours(vocabulary: DataFrame, shard_letters: int) -> DataFrame:
    """Return partial counts (`_NEIGHBOUR_COUNT_SCHEMA`) that count each pair once for both words."""
    total_letters = 4 * (vocabulary.agg(F.sum(F.length("word") + 1)).first()[0] or 1)
    task_count = min(
        get_shuffle_partitions(vocabulary.sparkSession),
        math.ceil(total_letters / _MIN_SHARD_LETTERS),
    )
    shard_count = max(task_count, math.ceil(total_letters / shard_letters))
    shard = pmod("meeting", lit(shard_count)).cast("int")
    search_keys = build_search_keys(vocabulary, shard_letters).withColumn(
        "shard", shard
    )
    by_shard = search_keys.repartitionById(
        max(task_count, shard_count // 4), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(_search_shard, _NEIGHBOUR_COUNT_SCHEMA)


def _search_shard(shard: pa.Table) -> pa.Table:
    _, block_ids, block_sizes = np.unique(
        shard["meeting"], return_inverse=True, return_counts=True
    )
    shard = shard.filter(block_sizes[block_ids] > 1)
    # Sort so that a word's candidate form is its neighbour with the lowest index.
    ranked = shard.group_by(["word", "n"], use_threads=False).aggregate([])
    ranked = ranked.sort_by([("n", "descending"), ("word", "ascending")])
    left, right = _find_neighbour_pairs(shard, ranked["word"])

    endpoints = np.concatenate([left, right])
    best_ranks = np.full(len(ranked), len(ranked))
    np.minimum.at(best_ranks, endpoints, np.concatenate([right, left]))
    matched_ids, counts = np.unique(endpoints, return_counts=True)
    forms = ranked.take(best_ranks[matched_ids])
    columns = [ranked["word"].take(matched_ids), counts, forms["word"], forms["n"]]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _find_neighbour_pairs(shard: pa.Table, words: pa.ChunkedArray) -> np.ndarray:
    """Return the shard's distinct neighbour pairs as a (2, n) array of indices into `words`."""
    if not len(words):
        return np.zeros((2, 0), np.int64)
    index = FMIndex(words.to_pylist())
    word_ids = pc.index_in(shard["word"], words).to_numpy()
    length, first, stop = (
        shard[name].to_numpy() for name in ("length", "first", "stop")
    )
    matches = []
    for left_half_is_exact in (True, False):
        is_query = (index.lengths[word_ids] == length) & (
            (first >= length // 2) == left_half_is_exact
        )
        matches.append(
            find_single_edit_matches(
                index,
                word_ids[is_query],
                first[is_query],
                stop[is_query],
                left_half_is_exact,
            )
        )
    query_ids, match_ids = pairs = np.hstack(matches)
    # Words of equal length match in both directions, so deduplicate those pairs.
    return pairs[
        :,
        (index.lengths[query_ids] > index.lengths[match_ids]) | (query_ids < match_ids),
    ]


def _resolve_root_forms(variants: DataFrame) -> DataFrame:
    """Return the `root` of each `form` that is itself a variant.

    Uses pointer jumping, which doubles the distance covered in each iteration. Counts grow
    geometrically along a chain, so a few iterations are enough.
    """
    pointers = variants.selectExpr("word AS form", "form AS root")
    pointers = pointers.join(variants.select("form").distinct(), "form", "left_semi")
    pointers, updated_count = snapshot_with_count(pointers)
    while updated_count:
        next_pointers = lookup_join(
            pointers, pointers.selectExpr("form AS root", "root AS further"), ["root"]
        )
        next_pointers = next_pointers.selectExpr(
            "form", "coalesce(further, root) AS root", "further"
        )
        pointers, updated_count = snapshot_with_count(
            next_pointers, "further IS NOT NULL"
        )
        pointers = pointers.drop("further")
    return pointers
