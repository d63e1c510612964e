"""Check fingerprints and similarity scores against a byte-by-byte reference implementation."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.fingerprints import (
    ALPHABET,
    fingerprint_documents,
    compute_fingerprint_batch,
    fingerprint_similarity,
    compute_similarity_batch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    random_words,
)


def mix_hash(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_fingerprint(text):
    window, hashes = 0, []
    for byte in (text or "").encode():
        window = window >> 8 | byte << 48
        hashes.append(mix_hash(2**64 - 1 - window) >> 32)

    def compute_signature(block_size):
        chunks = []
        is_chunk_open = False
        last_boundary_hash = None
        for value in hashes:
            if not is_chunk_open and len(chunks) < 64:
                chunks.append([])
            chunks[-1].append(value)
            is_chunk_open = len(chunks[-1]) < 3 * block_size
            if value < 2**32 // block_size and value != last_boundary_hash:
                is_chunk_open, last_boundary_hash = False, value
        return "".join(ALPHABET[mix_hash(sum(chunk)) >> 58] for chunk in chunks)

    block_size = 1
    while 48 * block_size < len(hashes):
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def likeness_by_table(one, other):
    def parse_signatures(fingerprint):
        block_size, fine, coarse = fingerprint.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    common_sizes = parse_signatures(one).keys() & parse_signatures(other).keys()
    if one == other or not common_sizes:
        return float(one == other)
    a = parse_signatures(one)[min(common_sizes)]
    b = parse_signatures(other)[min(common_sizes)]
    ngram_size = max(1, min(4, len(a) // 2, len(b) // 2))
    if not any(
        a[start : start + ngram_size] in b for start in range(len(a) - ngram_size + 1)
    ):
        return 0.0
    costs = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, y in enumerate(b):
            costs.append(
                prev_costs[column]
                if x == y
                else 1 + min(prev_costs[column + 1], costs[-1])
            )
    return 1 - costs[-1] / (len(a) + len(b))


@given(
    st.lists(
        st.tuples(st.text(max_size=200), st.integers(1, 30)), min_size=1, max_size=6
    )
)
@settings(deadline=None)
def test_fingerprint_is_independent_of_other_texts_in_batch(parts):
    texts = [text * repeats for text, repeats in parts]

    actual = compute_fingerprint_batch(pa.array([text.encode() for text in texts]))

    assert actual == [reference_fingerprint(text) for text in texts]


def test_similarity_matches_edit_distance_reference():
    rng = random.Random(1)

    def random_signature():
        return "".join(rng.choices("Az9+/", k=rng.choice([0, 1, 3, 6, 20, 63, 64, 64])))

    fingerprints = [
        f"{rng.choice([1, 2, 4])}:{random_signature()}:{random_signature()}"
        for _ in range(40)
    ]
    left, right = zip(*product(fingerprints, fingerprints))

    actual = compute_similarity_batch(pa.array(left), pa.array(right)).to_pylist()

    assert actual == pytest.approx(list(map(likeness_by_table, left, right)))


def test_edited_copies_are_similar_at_any_length_and_unrelated_texts_are_not(spark):
    rng, rows = random.Random(2), []
    for doc_id, num_words in enumerate([40, 300, 5000, 100_000] * 3):
        words = random_words(rng, num_words)
        half_replaced = words[: num_words // 2] + random_words(rng, num_words // 2)
        versions = (
            words,
            ["new", *apply_random_edits(rng, words, 2)],
            half_replaced,
            random_words(rng, num_words),
        )
        rows.append((doc_id, *map(" ".join, versions)))
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, a string, b string, c string"
    )

    result_df = fingerprint_documents(docs_df, {"copy": "a", "half": "b", "other": "c"})

    for copy_score, half_score, other_score in collect_sorted_by_id(
        result_df, "near_copy", "near_half", "near_other"
    ):
        assert (
            0.6 < copy_score < 1 and 0.25 < half_score < copy_score and other_score == 0
        )


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark):
    random_text = " ".join(random_words(random.Random(3), 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        random_text,
        "a line that comes again\n" * 2000 + random_text[:900],
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "1 AS fingerprint", "2 AS near_same", "3 AS n"
    )

    result_df = fingerprint_documents(docs_df, {"same": "text"})

    expected = [(reference_fingerprint(text), 1.0, 3) for text in texts]
    assert collect_sorted_by_id(result_df, "fingerprint", "near_same", "n") == expected
    assert expected[0][0] == "1::"


def test_repetitive_text_is_similar_to_copy_with_different_suffix():
    rng = random.Random(4)
    texts = [
        (" ".join(random_words(rng, num_words)) + "\n") * 300
        for num_words in range(1, 40)
    ]
    variants = [
        (t[: len(t) * 2 // 3] + " ".join(random_words(rng, 5000)))[: len(t)]
        for t in texts
    ]

    originals, variants = (
        compute_fingerprint_batch(pa.array(map(str.encode, batch)))
        for batch in (texts, variants)
    )

    assert (
        min(
            compute_similarity_batch(
                pa.array(originals), pa.array(variants)
            ).to_pylist()
        )
        > 0.2
    )


def test_similarity_is_null_for_invalid_fingerprints(spark):
    df = documents(spark, [None, "", "1:?:", f"1:{'A' * 65}:", "1:A:A"])

    result_df = df.withColumn("score", fingerprint_similarity("text", "text"))

    assert collect_sorted_by_id(result_df, "score") == [None, None, None, None, 1.0]


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
