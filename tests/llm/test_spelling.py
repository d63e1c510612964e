"""Test spelling variant groups against a brute-force comparison of all word pairs."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.fm_index import MatchIntervals, FMIndex, find_single_edit_matches
from ledgerwatch.llm.spelling import (
    extract_words,
    build_search_keys,
    group_spelling_variants,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, collect_multiset

WORD_LISTS = st.lists(
    st.text("ab\x00é𝄞", min_size=1, max_size=6), min_size=1, unique=True
)


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if shorter == longer or len(longer) > len(shorter) + 1:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_groups(occurrences, min_length=5, min_count=3):
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return to_multiset(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def make_occurrences_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


@given(WORD_LISTS, st.booleans())
@settings(deadline=None)
def test_search_finds_each_single_substitution_or_deletion_once(words, rightward):
    index = FMIndex(words)

    hits = find_single_edit_matches(
        index, np.arange(len(words)), 0 * index.lengths, index.lengths, rightward
    )

    expected = [
        (a, b)
        for a, b in product(words, words)
        if is_within_one_edit(a, b) and len(a) >= len(b)
    ]
    assert Counter((words[a], words[b]) for a, b in zip(*hits)) == Counter(expected)


@given(WORD_LISTS, st.randoms())
@settings(deadline=None)
def test_fm_index_extends_pattern_bidirectionally_in_any_order(words, rng):
    index, delimited = FMIndex(words), [f"#{word}#" for word in words]
    matches = MatchIntervals(*np.array([[0], [0], [0], [sum(index.lengths + 1)]]))
    start = stop = rng.randint(1, len(words[0]))

    while (start, stop) != (0, len(delimited[0])):
        rightward = stop < len(delimited[0]) and (
            start in (0, stop) or rng.random() < 0.5
        )
        start, stop = (start, stop + 1) if rightward else (start - 1, stop)
        symbol = index.symbols(np.array([0]), (stop - 1 if rightward else start) - 1)
        matches, pattern = (
            index.extend(matches, symbol, rightward),
            delimited[0][start:stop],
        )
        is_match = [
            word.startswith(pattern, n) for word in delimited for n in range(len(word))
        ]
        assert matches.size.tolist() == [sum(is_match)]

    assert index.words_of(matches).tolist() == [0]


@pytest.mark.parametrize("shard_letters", [500_000, 300])
def test_groups_match_brute_force(spark, shard_letters):
    rng, words = random.Random(1), []
    for _ in range(700):
        prefix = "thesamestart" if rng.random() < 0.4 else ""
        word = prefix + "".join(rng.choices("abÀ", k=rng.randint(1, 6)))
        words += [word] * int(rng.paretovariate(0.9) % 60)

    result = group_spelling_variants(
        make_occurrences_df(spark, words), 1, 2, shard_letters=shard_letters
    )

    assert collect_multiset(result) == brute_force_groups(
        words, min_length=1, min_count=2
    )


def test_skewed_search_keys_are_split_to_fit_shard_size(spark):
    words = ["thesamestart" + "".join(suffix) for suffix in product("abcd", repeat=5)]
    vocabulary = make_occurrences_df(spark, words).selectExpr("word", "1L AS n")

    key_counts = (
        build_search_keys(vocabulary, shard_letters=1700).groupBy("meeting").count()
    )

    assert max(collect_multiset(key_counts, "count")) <= (101,)


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = ["aaaaa" + "b" * length for length in range(7)]
    words = [word for step, word in enumerate(chain) for _ in range(3 << step)]
    words += ["tiesz"] * 3 + ["tiesÀ"] * 6 + ["tiesb"] * 6

    result = group_spelling_variants(make_occurrences_df(spark, words))

    assert collect_multiset(result, "word", "form", "root") == to_multiset(
        [(word, parent, chain[-1]) for word, parent in zip(chain, [*chain[1:], None])]
        + [
            ("tiesz", "tiesb", "tiesb"),
            ("tiesÀ", None, "tiesÀ"),
            ("tiesb", None, "tiesb"),
        ]
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    words_df = extract_words(
        documents(spark, ["ÉCOLE d'Été, x9Straße×Ā WORDS"]), min_length=3
    )

    assert collect_multiset(words_df, "word") == to_multiset(
        [("École",), ("Été",), ("straße×",), ("words",)]
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    long_word = "ab" * 400
    texts = [*EDGE_CASE_TEXTS, long_word, long_word, long_word[1:]]
    docs = documents(spark, texts).selectExpr(
        "nullif(doc_id, 5) doc_id", "text", "1 run", "2 word"
    )
    words_df = extract_words(docs.union(docs).union(docs)).selectExpr(
        "word", "'x' AS n", "1 AS form"
    )

    result = group_spelling_variants(
        words_df.unionByName(make_occurrences_df(spark, [None, ""] * 3), True)
    )

    assert collect_multiset(result) == brute_force_groups(
        ["x" * 70_000, long_word, long_word, long_word[1:]] * 3
    )


def test_empty_input_returns_no_groups(spark):
    result = group_spelling_variants(extract_words(documents(spark, [])))

    assert (
        result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result.isEmpty()
    )
