import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm import substrings
from ledgerwatch.llm.substrings import remove_repeated_passages
from ledgerwatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)
from tests.support import to_multiset, collect_multiset

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def windows(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def reference_dedup_words(texts, length):
    word_lists = list(map(words_of, texts))
    counts = Counter(
        window for words in word_lists for window in windows(words, length)
    )
    for words in word_lists:
        starts = [
            i for i, window in enumerate(windows(words, length)) if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield [word for i, word in enumerate(words) if i not in removed]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    long_doc, shared_passage, shared_line, intra_doc_repeat = (
        random_words(rng, count) for count in (3000, 60, 12, 40)
    )
    at_threshold = random_words(rng, 35)
    below_threshold = random_words(rng, 34)

    def add_random_context(passage):
        prefix, suffix = (
            random_words(rng, rng.randrange(40), vocabulary=3) for _ in range(2)
        )
        return prefix + passage + suffix

    word_lists = [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        intra_doc_repeat + random_words(rng, 9) + intra_doc_repeat,
        ["z"] * 36,
        ["y"] * 35,
    ]
    word_lists += [
        add_random_context(passage)
        for passage in (shared_passage, shared_line)
        for _ in range(70)
    ]
    word_lists += [
        [f"p{n}", *passage, f"q{n}"]
        for passage in (at_threshold, below_threshold)
        for n in range(2)
    ]
    word_lists += [random_words(rng, 7) * 60, word_lists[-1]]
    separators = [" ", "\n", "\t "]
    joined_texts = [
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    ]
    return joined_texts + EDGE_CASE_TEXTS * 2


@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS)
def test_matching_statistics_return_longest_repeated_match_lengths(passages, words):
    automaton = SuffixAutomaton.of(map(b" ".join, passages))
    counts = Counter(
        ngram
        for passage in passages
        for n in range(1, 13)
        for ngram in windows(passage, n)
    )

    assert list(
        SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(words)
    ) == [
        max(
            n
            for n in range(end + 1)
            if n == 0 or counts[tuple(words[end - n : end])] > 1
        )
        for end in range(1, len(words) + 1)
    ]


@pytest.mark.parametrize(
    "length, broadcast_bytes",
    [(35, 10**7), (35, 0), (6, 5000)],
    ids=["broadcast", "lanes", "both"],
)
def test_substring_dedup_matches_brute_force(
    spark, texts, monkeypatch, length, broadcast_bytes
):
    monkeypatch.setattr(substrings, "_LANE_OCCURRENCES", 20)
    deduped_df = remove_repeated_passages(
        documents(spark, texts),
        length,
        shard_bytes=5000,
        broadcast_bytes=broadcast_bytes,
    )

    result = [
        (words_of(text), *counts)
        for text, *counts in collect_sorted_by_id(
            deduped_df, "text", "n_words", "n_removed"
        )
    ]
    assert result == [
        (expected_words, len(words_of(text)), len(words_of(text)) - len(expected_words))
        for text, expected_words in zip(texts, reference_dedup_words(texts, length))
    ]


def test_preserves_whitespace_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "x\ta b c\ny\n"),
        (None, "a b c z"),
        (1, "d e f"),
        (1, "d e f"),
        (1, " g "),
    ]
    docs = spark.createDataFrame([*rows, (2, None)], DOCUMENT_SCHEMA)
    deduped_df = remove_repeated_passages(
        docs.selectExpr("*", "7 AS spans", "'x' AS n_words"), 3
    )

    assert collect_multiset(
        deduped_df, "doc_id", "text", "spans", "n_words"
    ) == to_multiset(
        [(None, "x\ty", 7, 5), (None, "z", 7, 4), (1, " g ", 7, 1), (2, None, 7, 0)]
        + [(1, "", 7, 3)] * 2
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
