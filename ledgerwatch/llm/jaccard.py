"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    collect_set,
    count,
    desc,
    expr,
    row_number,
    sort_array,
)

from ledgerwatch.llm import links
from ledgerwatch.llm.frames import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    pack_columns,
    unpack_columns,
    to_isolated_session,
)
from ledgerwatch.llm.metric_join import join_regions
from ledgerwatch.llm.tasks import slice_by_bytes, release_memory
from ledgerwatch.llm.voronoi import MetricJoin
from ledgerwatch.llm.words import TokenizedTexts, hash_ngrams
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.sieve import KeyBloomFilter, bloom_key_sql
from ledgerwatch.session import rebind_to_session
from ledgerwatch.sources.scratch import (
    snapshot_with_count,
    snapshot,
    temporary_snapshot,
)

_PROFILE_SCHEMA = (
    "id bigint, id_key bigint, text_key bigint,"
    " digest binary, n_shingles bigint, probes array<bigint>, probes_needed bigint"
)
_SET_SCHEMA = (
    "node bigint, copies bigint, elements array<bigint>, overlap_needed bigint"
)


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    task_elements: int = 2_000_000,
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    A shingle set holds a document's distinct n-grams of `shingle_words` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two documents are linked when their Jaccard
    similarity is at least `percent` percent. Shingles are compared by 64-bit hash; otherwise the
    join is exact, with no cap on candidates or matches.

    Null texts and texts with no words are never linked. Each input row produces one output row:
    duplicate rows count as copies of each other, and a component's ID is null only if all its
    `doc_id` values are null. Texts are never truncated, and empty input gives an empty result.

    Args:
        docs: DataFrame with `doc_id` and `text`; other columns are ignored.
        task_elements: Approximate number of shingles a task holds in memory at a time.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the component),
        `n_links` (number of directly linked rows) and `kept` (true for one row with that ID).
    """
    join = MetricJoin(percent, count_links=True, task_elements=task_elements)
    clusters_df = _classes(docs, ShingleConfig(shingle_words, percent), join)
    return clusters_df.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    task_elements: int = 2_000_000,
) -> DataFrame:
    """Return the row that `cluster_by_jaccard` keeps for each cluster, with all input columns.

    Link counts are not needed, so most members of a large cluster are only compared with a pivot.
    Rows with the same ID and text are deduplicated within each task before the shuffle.
    """
    join = MetricJoin(percent, count_links=False, task_elements=task_elements)
    grouped = _classes(docs, ShingleConfig(shingle_words, percent), join).groupBy(
        *DOC_KEY_COLUMNS
    )
    keep_flags = grouped.agg(
        bool_or("kept").alias("any_stay"), bool_and("kept").alias("all_stay")
    )
    kept_keys, duplicate_count = snapshot_with_count(
        keep_flags.filter("any_stay"), "NOT all_stay"
    )

    keyed_df = pack_columns(docs, *build_doc_keys())
    deduped_df = lookup_join(
        keyed_df, kept_keys.filter("all_stay"), DOC_KEY_COLUMNS, "left_semi"
    )
    if duplicate_count:
        duplicates_df = lookup_join(
            keyed_df,
            snapshot(kept_keys.filter("NOT all_stay")),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        deduped_df = deduped_df.union(duplicates_df.dropDuplicates(DOC_KEY_COLUMNS))
    return unpack_columns(deduped_df, {})


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size in words and the Jaccard similarity threshold as a percentage."""

    words: int
    percent: int

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        tokens = TokenizedTexts(pc.ascii_lower(texts))
        token_hashes = tokens.fingerprints()
        ngram_hashes = hash_ngrams(token_hashes, self.words)
        for start, stop in pairwise(tokens.bounds.tolist()):
            if stop == start:
                yield ngram_hashes[:0]
            elif stop - start < self.words:
                yield hash_ngrams(token_hashes[start:stop], stop - start)
            else:
                shingles = np.sort(ngram_hashes[start : stop - self.words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def overlap_needed(self, size: int) -> int:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-size * self.percent // 100)

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with its shingle set's digest, size and prefix-filter *probes*.

        If a set shares all but m of its shingles, the k smallest shared ones are among its m + k
        smallest. That prefix forms its probes, so two matching sets share at least min(k1, k2).
        """
        for batch in batches:
            for span in slice_by_bytes(batch["text"]):
                rows = batch[span]
                digests, sizes, probes, probes_needed = zip(
                    *map(self._profile, self.sets(rows["text"]))
                )
                columns = {name: rows[name] for name in ("id", "id_key", "text_key")}
                columns["digest"] = pa.array(digests, pa.binary())
                columns["n_shingles"] = pa.array(sizes)
                columns["probes"] = pa.array(probes, pa.list_(pa.int64()))
                columns["probes_needed"] = pa.array(probes_needed)
                yield pa.record_batch(columns)
        release_memory()

    def whole_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with its full shingle set."""
        for batch in batches:
            for span in slice_by_bytes(batch["text"]):
                rows = batch[span]
                shingle_sets = list(self.sets(rows["text"]))
                columns = {name: rows[name] for name in ("node", "copies")}
                columns["elements"] = pa.array(shingle_sets, pa.list_(pa.int64()))
                columns["overlap_needed"] = pa.array(
                    self.overlap_needed(len(s)) for s in shingle_sets
                )
                yield pa.record_batch(columns)
        release_memory()

    def _profile(
        self, shingles: np.ndarray
    ) -> tuple[bytes | None, int, np.ndarray, int]:
        size = len(shingles)
        min_overlap = self.overlap_needed(len(shingles))
        digest = blake2b(shingles.tobytes(), digest_size=20).digest() if size else None
        probes = shingles[: size - min_overlap + self._spare_probes(size)]
        return digest, size, probes, self._spare_probes(min_overlap)

    def _spare_probes(self, size: int) -> int:
        return 1 + self.overlap_needed(size) // 16


def _classes(docs: DataFrame, config: ShingleConfig, join: MetricJoin) -> DataFrame:
    texts = to_isolated_session(
        docs.select(expr("bigint(doc_id) AS id"), *build_doc_keys(), "text")
    )
    profiles = links.add_row_ids(texts.mapInArrow(config.profiles, _PROFILE_SCHEMA))
    with temporary_snapshot(profiles) as profiles_snapshot:
        rows = snapshot(profiles_snapshot.withColumn("probes", F.size("probes")))
        unique_counts = snapshot(_count_unique_probes(profiles_snapshot))
    nodes = snapshot(links.deduplicate_nodes(rows, DOC_KEY_COLUMNS))

    is_candidate = expr(
        "max(probes - probes_needed) >= coalesce(sum(lonely), 0) AS has_chance"
    )
    candidate_flags = (
        rows.join(unique_counts, "row", "left").groupBy("digest").agg(is_candidate)
    )
    candidates = snapshot(nodes.join(candidate_flags.filter("has_chance"), "digest"))
    bloom_key = bloom_key_sql("document", *DOC_KEY_COLUMNS)
    candidate_texts = (
        KeyBloomFilter(candidates.selectExpr(bloom_key))
        .passing(texts, bloom_key)
        .join(candidates, DOC_KEY_COLUMNS)
    )
    candidate_texts = candidate_texts.dropDuplicates(DOC_KEY_COLUMNS).select(
        "node", "copies", "text"
    )
    with temporary_snapshot(
        candidate_texts.mapInArrow(config.whole_sets, _SET_SCHEMA)
    ) as shingle_sets:
        members = snapshot(_assign_initial_regions(shingle_sets))
    return rebind_to_session(
        docs.sparkSession,
        links.assign_components(rows, nodes, join_regions(join, members)),
    )


def _count_unique_probes(profiles: DataFrame) -> DataFrame:
    """Count the probes unique to each distinct set, keyed by one `row` among its duplicates."""
    probes = profiles.selectExpr(
        "row", "xxhash64(digest) AS set", "explode(probes) AS probe"
    )
    probe_rows = probes.groupBy("probe").agg(
        expr("if(min(set) = max(set), min(row), NULL) AS row")
    )
    return probe_rows.dropna().groupBy("row").agg(count("*").alias("lonely"))


def _assign_initial_regions(shingle_sets: DataFrame) -> DataFrame:
    """Assign each set to the region of every pivot it shares a rare shingle with.

    Unrelated texts are all at distance 1, so a small pivot sample cannot partition them. Instead,
    the first level uses one pivot per rare shingle: the first set containing it. A set's rare
    shingles are those left after dropping its `overlap_needed - 1` most frequent. Matching sets
    always share one, and are compared in the region of their first common pivot.
    """
    shingle_exprs = ["node", "overlap_needed", "explode(elements) AS shingle"]
    sole_node = expr("if(count(*) = 1, min(node), NULL) AS node")
    counts = (
        shingle_sets.selectExpr(shingle_exprs)
        .groupBy("shingle")
        .agg(count("*").alias("count"), sole_node)
    )
    # Keep one row per shared shingle, and collapse each node's unique shingles into a single row.
    counts = counts.groupBy("node", expr("if(node IS NULL, shingle, NULL) AS shingle"))
    counts = snapshot(counts.agg(F.sum("count").alias("count")))
    shared_counts = counts.drop("node").dropna()
    unique_counts = counts.drop("shingle").dropna()

    has_min_overlap = "size(elements) - coalesce(count, 0) >= overlap_needed"
    shingles = (
        shingle_sets.join(unique_counts, "node", "left")
        .filter(has_min_overlap)
        .selectExpr(shingle_exprs)
    )
    by_frequency = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = lookup_join(shingles, shared_counts, ["shingle"], "inner")
    ranked = ranked.withColumn("rank", row_number().over(by_frequency))
    rare_shingles = snapshot(
        ranked.filter("rank >= overlap_needed").select("node", "shingle")
    )

    pivots = rare_shingles.groupBy("shingle").agg(
        F.min("node").alias("pivot"), count("*").alias("uses")
    )
    node_pivots = _prune_redundant_pivots(
        lookup_join(rare_shingles, pivots.filter("uses > 1"), ["shingle"], "inner")
    )
    assignments = shingle_sets.join(node_pivots, "node").selectExpr(
        "*", "posexplode(pivots) AS (earlier, pivot)"
    )
    return assignments.selectExpr(
        "string(pivot) AS region",
        "node",
        "copies",
        "elements",
        "slice(pivots, 1, earlier) AS marks",
    )


def _prune_redundant_pivots(node_pivots: DataFrame) -> DataFrame:
    """Return the sorted `pivots` of each `node`, dropping those whose region cannot add a link.

    A region is redundant if all its members have the same earlier first pivot, since they are
    already compared there. Pruning uses only IDs, so a templated document's shingle set is not
    replicated for each of its variable fields.
    """
    pivots = sort_array(collect_set("pivot")).alias("pivots")
    pivot_lists = node_pivots.groupBy("node").agg(pivots)
    assignments = snapshot(
        pivot_lists.selectExpr("node", "pivots[0] AS first", "explode(pivots) AS pivot")
    )
    is_needed = expr("min(first) < max(first) OR min(first) = pivot AS is_needed")
    needed_pivots = assignments.groupBy("pivot").agg(is_needed).filter("is_needed")
    return (
        lookup_join(assignments, needed_pivots, ["pivot"], "left_semi")
        .groupBy("node")
        .agg(pivots)
    )
