"""SentencePiece encoding and decoding for BPE models. See `prefix_table` for the algorithm."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from ledgerwatch.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
)
from ledgerwatch.llm.prefix_table import BatchEncoder
from ledgerwatch.llm.tasks import make_batch_udf, make_scalar_udf
from ledgerwatch.llm.words import null_to_empty

# Larger batches benefit more from repeated words, but their arrays take many times the text's size.
_BATCH_BYTES = 1 << 19

# Never occurs in valid UTF-8. Stops the bytes on either side of a control token from being decoded
# as one character.
_BOUNDARY_BYTE = b"\xff"


def encode(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode the full text as token IDs, including BOS and EOS. Null text is treated as empty."""
    encode_udf = make_batch_udf(
        lambda: BatchEncoder(model).encode, "array<int>", _BATCH_BYTES
    )
    return encode_udf(null_to_empty(text))


def decode(token_ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode token IDs to text. Nulls are skipped, and out-of-vocabulary IDs raise an error."""
    non_null_ids = array_compact(coalesce(token_ids, array().cast("array<int>")))
    return make_scalar_udf(lambda: Decoder(model).decode, "string")(non_null_ids)


def tokenize(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize `text` into the format training jobs read, and decode it for round-trip validation.

    Every row, including duplicates, is encoded independently and in full. Empty input produces
    empty output. Null text is treated as empty and yields only the BOS and EOS IDs. The added
    columns overwrite input columns of the same name.

    Returns:
        The input rows with `token_bytes` (token IDs as little-endian 32-bit integers), `n_tokens`
        and `decoded_text`.
    """

    def make_round_trip_fn():
        encoder = BatchEncoder(model)
        decoder = Decoder(model)

        def round_trip(texts: Sequence[str]) -> list[tuple[bytes, int, str]]:
            return [
                (ids.tobytes(), len(ids), decoder.decode(ids))
                for ids in encoder.encode(texts)
            ]

        return round_trip

    schema = "token_bytes binary, n_tokens bigint, decoded_text string"
    result = make_batch_udf(make_round_trip_fn, schema, _BATCH_BYTES)(
        null_to_empty("text")
    )
    return docs.withColumns(
        {name: result[name] for name in ("token_bytes", "n_tokens", "decoded_text")}
    )


class Decoder:
    """Decodes token IDs to text, replacing each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._surfaces = [
            self._surface(token_id) for token_id in range(len(model.pieces))
        ]

    def decode(self, token_ids: Iterable[int]) -> str:
        model = self._model
        token_ids = np.asarray(token_ids, np.int64)
        if len(token_ids) and not 0 <= token_ids.min() <= token_ids.max() < len(
            model.pieces
        ):
            raise ValueError("An id is outside the vocabulary")
        tokens = token_ids.tolist()
        segments = b"".join([self._surfaces[token] for token in tokens]).split(
            _BOUNDARY_BYTE
        )
        text = "".join(map(_decode_utf8_lenient, segments))
        first_piece = next(
            (model.pieces[t] for t in tokens if model.kinds[t] != CONTROL), ""
        )
        return (
            text[1:]
            if model.adds_space and first_piece.startswith(SPACE_MARK)
            else text
        )

    def _surface(self, token_id: int) -> bytes:
        piece_type = self._model.kinds[token_id]
        if piece_type == BYTE:
            # Map 0xFF to 0xFE, which is also invalid UTF-8 but cannot collide with _BOUNDARY_BYTE.
            return bytes([min(self._model.byte_of(token_id), 0xFE)])
        if piece_type == UNKNOWN:
            return self._model.unknown_text.encode()
        if piece_type == CONTROL:
            return _BOUNDARY_BYTE
        return self._model.pieces[token_id].replace(SPACE_MARK, " ").encode()


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
