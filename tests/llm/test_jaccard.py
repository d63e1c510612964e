import random
import re
from collections import namedtuple

import numpy as np
import pytest

from ledgerwatch.llm import jaccard
from ledgerwatch.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from ledgerwatch.llm.metric_join import join_regions
from ledgerwatch.llm.voronoi import MetricJoin, join_region
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    brute_force_components,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)
from tests.support import to_multiset, get_physical_plan, collect_multiset

Member = namedtuple("Member", "region node copies elements marks")


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def make_overlapping_sets(rng, count):
    """Generate ranges with similar offsets and sizes, so that many pairs lie near every boundary."""
    starts = (rng.randrange(200) for _ in range(count))
    return [set(range(start, start + rng.randint(30, 45))) for start in starts]


def components_from_tallies(link_counts, num_nodes):
    degrees, roots = [0] * num_nodes, list(range(num_nodes))
    for node, connected_to, n_links in link_counts:
        degrees[node] += n_links
        low, high = sorted((roots[node], roots[connected_to]))
        roots = [low if root == high else root for root in roots]
    return list(zip(degrees, roots))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    hot_doc = random_words(rng, 120)
    common_prefix = random_words(rng, 60)
    chain = [random_words(rng, 80)]
    for _ in range(30):
        chain.append(chain[-1][5:] + random_words(rng, 5))
    word_lists = chain + [
        apply_random_edits(rng, hot_doc, rng.randrange(6)) for _ in range(90)
    ]
    word_lists += [
        common_prefix + random_words(rng, rng.randrange(20)) for _ in range(40)
    ]
    word_lists += [
        random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(30)
    ]
    long_doc = random_words(rng, 30_000)
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        long_doc[:20_000] + random_words(rng, 10_000),
    ]
    # Sets of 10, 8 and 7 shingles: one pair exactly at the threshold and one just below it.
    word_lists += map(
        list, ["abcdefghijklmn", "ABCDEFGHIJKL", "nopqrstuvwxyz1", "nopqrstuvwx"]
    )
    return (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["Über", "über"]
    )


@pytest.mark.parametrize("seed", range(5))
def test_recursion_within_task_counts_each_edge_once(seed):
    sets = make_overlapping_sets(random.Random(seed), 300)
    rows = [
        Member("r", n, 1, np.array(list(s)), np.array([], int))
        for n, s in enumerate(sets)
    ]
    expected = brute_force_components(sets, is_similar)

    with_counts = components_from_tallies(
        join_region(MetricJoin(80, True, 10**6), iter(rows)), len(sets)
    )
    without_counts = components_from_tallies(
        join_region(MetricJoin(80, False, 10**6), iter(rows)), len(sets)
    )

    assert with_counts == expected
    assert [root for _, root in without_counts] == [root for _, root in expected]


def test_recursion_across_tasks_counts_each_edge_once(spark):
    sets = make_overlapping_sets(random.Random(9), 250)
    schema = "region string, node bigint, copies bigint, elements array<long>, marks array<long>"
    members_df = spark.createDataFrame(
        [("r", n, 1, list(s), []) for n, s in enumerate(sets)], schema
    )

    link_counts = join_regions(
        MetricJoin(80, True, task_elements=4000), members_df
    ).collect()

    assert components_from_tallies(link_counts, len(sets)) == brute_force_components(
        sets, is_similar
    )


def test_dense_region_of_small_sets_is_partitioned_across_tasks(spark):
    sets = [{*range(20), 100 + n % 40, 200 + n % 37, 300 + n} for n in range(1100)]
    schema = "region string, node bigint, copies bigint, elements array<long>, marks array<long>"
    members_df = spark.createDataFrame(
        [("r", n, 1, list(s), []) for n, s in enumerate(sets)], schema
    )

    link_counts_df = join_regions(
        MetricJoin(80, True, task_elements=2_000_000), members_df
    )

    assert re.search(
        r"Exchange .*region#.*high#.*low#", get_physical_plan(link_counts_df)
    )
    assert components_from_tallies(
        link_counts_df.collect(), len(sets)
    ) == brute_force_components(sets, is_similar)


@pytest.mark.parametrize(
    "task_elements", [2_000_000, 3000], ids=["whole", "hot group split"]
)
def test_clusters_match_brute_force(spark, texts, task_elements):
    result_df = cluster_by_jaccard(documents(spark, texts), task_elements=task_elements)

    sets = list(map(shingles, texts))
    assert collect_sorted_by_id(
        result_df, "n_shingles", "n_links", "component_id", "kept"
    ) == [
        (len(sets[n]), degree, root, root == n)
        for n, (degree, root) in enumerate(brute_force_components(sets, is_similar))
    ]


def test_templated_documents_are_not_replicated_per_placeholder(spark, monkeypatch):
    def join_and_count(join, members_df):
        member_counts.append(members_df.count())
        return join_regions(join, members_df)

    rng, member_counts = random.Random(4), []
    template = random_words(rng, 600)
    templated_texts = [
        " ".join(
            f"slot{rng.randrange(20)}" if n % 50 == 9 else w
            for n, w in enumerate(template)
        )
        for _ in range(150)
    ]
    monkeypatch.setattr(jaccard, "join_regions", join_and_count)

    actual = collect_sorted_by_id(
        cluster_by_jaccard(documents(spark, templated_texts)), "n_links", "component_id"
    )

    assert actual == brute_force_components(
        list(map(shingles, templated_texts)), is_similar
    )
    assert member_counts[0] <= 2 * len(templated_texts)


def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    rows = [(2, "a b"), (2, "a b"), (3, "A  B"), (None, "a b"), (2, "c"), (None, "d")]
    rows += [(5, None), (5, None), (6, "")]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    docs_df = docs_df.selectExpr(
        "*", "1 AS kept", "2 AS original", "3 AS id_key", "4 AS `a.b`"
    )

    expected = [(2, "a b"), (2, "c"), (None, "d"), (5, None), (5, None), (6, "")]
    result_df = drop_near_duplicates(docs_df)
    assert "partial_first" in get_physical_plan(
        result_df
    ) and "Window" not in get_physical_plan(result_df)
    assert collect_multiset(result_df) == to_multiset(
        (*row, 1, 2, 3, 4) for row in expected
    )


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0
