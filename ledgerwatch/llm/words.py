"""Word tokenization on ASCII whitespace, and hashing of words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

WHITESPACE_CHARS = r"\x20\x09-\x0D"
"""Word delimiters, for use inside a regex character class."""

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(
            null_to_empty(text), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
        )
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    Attributes:
        data: The UTF-8 encoded texts, separated and padded with spaces.
        starts, ends: The byte offsets of each word in `data`.
        bounds: Text `i` spans the word indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.bounds = np.searchsorted(self.starts, text_starts)

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words from `start` to `stop` (exclusive), preserving inner whitespace."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all its bytes, in 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        offsets = np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        bytes_left = np.repeat(self.ends, chunk_counts) - offsets
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[offsets] << (8 * np.maximum(8 - bytes_left, 0)).astype(
            np.uint64
        )
        chunk_hashes = splitmix64_mix(
            chunks + bytes_left.astype(np.uint64) * _GOLDEN_RATIO
        )
        return np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_indices == 0))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of word hashes, indexed by start position."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    multipliers = splitmix64_mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset, multiplier in enumerate(multipliers):
        hashes += word_hashes[offset : offset + ngram_count] * multiplier
    return splitmix64_mix(hashes).view(np.int64)
