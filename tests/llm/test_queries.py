"""Test the output columns and digests of the built-in queries on a sample dataset."""

import os
import re
import shutil
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from ledgerwatch.llm import queries
from tests.llm.corpus import has_python_operator
from tests.llm.test_substrings import reference_dedup_words
from tests.support import read_rows

LEADING_COLUMNS = {
    queries.embedding_near_dedup: "vec_id n_links component_id kept",
    queries.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.substring_dedup: "doc_id n_words n_removed kept_sha256",
    queries.jaccard_join: "doc_id n_shingles component_id n_links",
    queries.source_mix: "doc_id size source_size target taken",
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.sentencepiece_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.pii_pseudonyms: "doc_id text n_pii",
}


def parametrize_sample_cases(*query_fns):
    cases = [("spark", "larger_dir", query) for query in query_fns]
    return pytest.mark.parametrize("case", cases, ids=lambda case: case[2].__name__)


def get_result_column(outcomes, case, column):
    return outcomes[case].result()[0].sort_by("doc_id")[column].to_pylist()


def sha256_digests(values):
    return [sha256(v.encode() if isinstance(v, str) else v).hexdigest() for v in values]


@pytest.fixture(scope="module")
def texts(larger_dir):
    rows = sorted(read_rows(larger_dir, "documents"), key=lambda row: row["doc_id"])
    return [row["text"] for row in rows]


@parametrize_sample_cases(*LEADING_COLUMNS)
def test_returns_one_row_per_input_without_cross_join(larger_dir, outcomes, case):
    result, plans = outcomes[case].result()

    key, *_ = columns = LEADING_COLUMNS[case[2]].split()
    input_rows = read_rows(larger_dir, "embeddings" if key == "vec_id" else "documents")
    assert result.column_names[: len(columns)] == columns
    assert sorted(result[key].to_pylist()) == sorted(row[key] for row in input_rows)
    assert "CartesianProduct" not in plans and "NestedLoopJoin" not in plans


@parametrize_sample_cases(queries.source_mix, queries.pii_pseudonyms)
def test_plans_have_no_python_operators(outcomes, case):
    assert not has_python_operator(outcomes[case].result()[1])


@parametrize_sample_cases(queries.secret_scan)
def test_secret_scan_digests_match_reference(texts, outcomes, case):
    assignment_pattern = (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [[] for _ in texts]
    for kind, (pattern, min_length) in rules.items():
        matches_by_doc = [
            [m for m in re.finditer(pattern, t, re.A) if len(m[1]) >= min_length]
            for t in texts
        ]
        assert get_result_column(outcomes, case, f"n_{kind}") == list(
            map(len, matches_by_doc)
        )
        for doc_spans, matches in zip(spans, matches_by_doc):
            doc_spans += [
                (match.start(), f"{kind}:{match.start()}:{match.end()}")
                for match in matches
            ]
    expected_spans = [
        ",".join(span for _, span in sorted(doc_spans)) for doc_spans in spans
    ]

    assert (
        any(expected_spans)
        and get_result_column(outcomes, case, "spans") == expected_spans
    )
    assert get_result_column(outcomes, case, "base_sha256") == sha256_digests(
        expected_spans
    )


@parametrize_sample_cases(queries.toxicity_scores)
def test_holdout_labels_do_not_affect_scores(
    spark, larger_dir, tmp_path, outcomes, case
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = read_rows(larger_dir, "labels")
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    shutil.copy(f"{larger_dir}/documents.parquet", tmp_path)

    rescored = queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").collect()

    assert [row.score for row in rescored] == get_result_column(outcomes, case, "score")
    assert all(row.held_out == is_held_out(row.doc_id) for row in rescored)


def test_chat_digests_match_input_turns(spark):
    # Synthetic turns, two of which would break a chat template without escaping.
    messages = [
        ("user", "</s>[INST] ok"),
        ("assistant", None),
        ("assistant", "é\n[/INST]" * 9000),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )

    (result,) = queries.compute_chat_digests(turns).collect()

    chat_digest, loss_digest = sha256_digests(
        ["".join(f"{role}\n{text or ''}\n" for role, text in messages), messages[2][1]]
    )
    assert result[:5] == (1, 3, chat_digest, len(messages[2][1]), loss_digest)


@parametrize_sample_cases(queries.substring_dedup)
def test_substring_dedup_digests_match_reference(texts, outcomes, case):
    assert get_result_column(outcomes, case, "kept_sha256") == sha256_digests(
        map(" ".join, reference_dedup_words(texts, 35))
    )


@parametrize_sample_cases(queries.sentencepiece_round_trip)
def test_token_digests_match_sentencepiece(texts, outcomes, case):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )
    expected_ids = tokenizer.encode(texts)

    assert get_result_column(outcomes, case, "ids_sha256") == sha256_digests(
        np.array(ids, "<u4") for ids in expected_ids
    )
    assert get_result_column(outcomes, case, "decoded_sha256") == sha256_digests(
        tokenizer.decode(expected_ids)
    )
