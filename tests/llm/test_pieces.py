import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.memo import PairCache
from ledgerwatch.llm.pieces import Decoder, decode, encode, tokenize
from ledgerwatch.llm.prefix_table import BatchEncoder
from ledgerwatch.llm.settings import load_tokenizer_model
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


@pytest.fixture(scope="module")
def model():
    return load_tokenizer_model()


@pytest.fixture(scope="module")
def coders(model):
    return BatchEncoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@settings(max_examples=500, deadline=None)
@given(text=st.text() | st.text(" ▁\n=-.0aeln𐀀"))
def test_encode_and_decode_match_sentencepiece(coders, library, text):
    encoder, decoder = coders
    ids = library.encode(text)

    assert encoder.encode([text])[0].tolist() == ids
    assert decoder.decode(ids) == library.decode(ids)


def test_tied_merges_and_concatenated_pieces_match_sentencepiece(
    model, coders, library
):
    rng = random.Random(6)
    texts = [
        f"{fragment * count}the"
        for fragment in (" ", "=", "a", "ab", " -")
        for count in range(70)
    ]
    texts += ["".join(rng.choices(model.pieces, k=4)) for _ in range(20_000)]

    assert [ids.tolist() for ids in coders[0].encode(texts)] == library.encode(texts)


def test_batch_encodes_mixed_length_and_empty_texts_independently(coders, library):
    rng = random.Random(9)
    fragments = ["the", "ing", "é", "𐀀", "\n", "==", "中文"]
    words = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(4))) for _ in range(1000)]
    texts += ["ends in spaces  ", "", "  starts with them", ""]

    assert [ids.tolist() for ids in coders[0].encode(texts)] == library.encode(texts)
    assert coders[0].encode([]) == []


def test_pair_cache_handles_slot_collisions():
    cache = PairCache(lambda a, b: 100 * a - b, slot_bits=3)
    rng = np.random.default_rng(1)
    for left, right in rng.integers(0, 9, (20, 2, 50)):
        assert np.array_equal(cache(left, right), 100 * left - right)


def test_decoding_non_canonical_ids_matches_sentencepiece(coders, library):
    rng = random.Random(7)
    byte_ids = [3 + byte for byte in "é€𝄞 ▁".encode() + b"\xff\xfe"]
    id_pool = [0, 1, 2, 259, 264, 28705, 28713, *byte_ids]
    sequences = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(5000)]

    assert [coders[1].decode(ids) for ids in sequences] == [
        library.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError):
        coders[1].decode([-1])


def test_tokenizes_dataframe_without_truncation(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "Two  spaces. " * 9000, "same", "same"]
    docs = documents(spark, texts).selectExpr("*", "'x' AS n_tokens")
    expected_ids = [library.encode(text or "") for text in texts]

    assert collect_sorted_by_id(
        tokenize(docs, model), "token_bytes", "n_tokens", "decoded_text"
    ) == [
        (np.array(ids, "<u4").tobytes(), len(ids), library.decode(ids))
        for ids in expected_ids
    ]
    encoded = docs.withColumn("ids", encode("text", model)).withColumn(
        "back", decode("ids", model)
    )
    assert collect_sorted_by_id(encoded, "ids", "back") == [
        (ids, text or "") for ids, text in zip(expected_ids, texts)
    ]
    assert tokenize(docs.filter("doc_id < 0"), model).collect() == []
