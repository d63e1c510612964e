"""Fuzzy document fingerprints using context-triggered piecewise hashing.

A chunk boundary is placed wherever the rolling hash of the last seven bytes falls below a
threshold, on average once every `block size` bytes. Each chunk is hashed to one signature
character. An edit only affects nearby chunks, so the edit distance between two signatures tracks
the edit distance between their texts (Kornblum, "Identifying almost identical files using context
triggered piecewise hashing", 2006).

The fingerprint format is `block size:signature:signature at twice that size`. The block size is the
power of two that yields 24 to 48 chunks for the text's length, so texts within a factor of two in
length always share a block size. Three rules keep repetitive text from skewing the signature: the
same window cannot trigger two consecutive boundaries, chunks are capped at three blocks, and the
64th chunk covers the rest of the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerwatch.llm.tasks import slice_by_bytes, release_memory
from ledgerwatch.llm.words import null_to_empty, concat_ranges, splitmix64_mix

WINDOW_BYTES = 7
USUAL_PIECES, MAX_PIECES = 48, 64
MAX_CHUNK_BLOCKS = 3
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

MIN_COMMON_SUBSTRING = 4
"""Consecutive chunks two signatures must share to be similar; single chunks can match by chance."""

_HASH_RANGE = 1 << 32
_BATCH_BYTES = 1 << 17
_ALPHABET_BYTES = np.frombuffer(ALPHABET.encode(), np.uint8)
_SIGNATURE_PATTERN = f"[{ALPHABET}]{{0,{MAX_PIECES}}}"
_FINGERPRINT_PATTERN = rf"^(?P<block>\d{{1,18}}):(?P<fine>{_SIGNATURE_PATTERN}):(?P<coarse>{_SIGNATURE_PATTERN})$"


def compute_fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text, whatever its length. Null is treated as empty."""

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = (
                compute_fingerprint_batch(batch[span])
                for span in slice_by_bytes(batch, _BATCH_BYTES)
            )
            yield pa.array(
                [value for result in results for value in result], pa.string()
            )
        release_memory()

    return arrow_udf(fingerprint_batches, "string")(null_to_empty(text).cast("binary"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints from 0 to 1 (identical), or null if either is null or malformed.

    The score is 1 minus the normalized insertion/deletion distance between the signatures at the
    smallest shared block size. It is 0 if they share no block size, or have no common substring
    of `MIN_COMMON_SUBSTRING` chunks (or half the shorter signature, if that is less).
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return compute_similarity_batch(left_batch, right_batch)

    return arrow_udf(compare, "double")(left, right)


def fingerprint_documents(
    docs: DataFrame, versions: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a `fingerprint` column for `text` and score it against other text columns in the row.

    All rows are preserved, including duplicates. Null texts are treated as empty, two empty texts
    are identical, and output columns overwrite input columns of the same name.

    Args:
        versions: Maps a name to a text column to compare against. Each entry adds
            `<name>_fingerprint` and the similarity score `near_<name>`.
    """
    versions = versions or {}
    version_columns = {
        f"{name}_fingerprint": compute_fingerprint(text)
        for name, text in versions.items()
    }
    hashed_df = docs.withColumns(
        {"fingerprint": compute_fingerprint("text"), **version_columns}
    )
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return hashed_df.withColumns(scores)


def compute_fingerprint_batch(texts: pa.Array) -> list[str]:
    """Compute fingerprints for a batch of texts given as bytes."""
    # Zero padding fills each text's first windows; trailing padding keeps 8-byte reads in bounds.
    padding = bytes(WINDOW_BYTES)
    data = padding.join([b"", *texts.to_pylist(), b""])
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + WINDOW_BYTES) - WINDOW_BYTES
    starts = ends - lengths
    windows = np.ndarray(
        len(data) - WINDOW_BYTES, "<u8", data, strides=(1,)
    ) >> np.uint64(8)
    hashes = (splitmix64_mix(~windows) >> np.uint64(32)).view(np.int64)
    prefix_sums = np.append(0, np.cumsum(hashes)).view(np.uint64)

    block_sizes = 2 ** np.frexp(np.maximum(lengths - 1, 0) // USUAL_PIECES)[1].astype(
        np.int64
    )
    positions = np.flatnonzero(
        hashes < np.repeat(_HASH_RANGE // block_sizes, lengths + WINDOW_BYTES)
    )
    text_ids = np.searchsorted(starts, positions, "right") - 1

    def build_signatures(block_sizes: np.ndarray) -> list[str]:
        is_trigger = (hashes[positions] < _HASH_RANGE // block_sizes[text_ids]) & (
            positions < ends[text_ids]
        )
        is_new = (
            np.diff(
                text_ids[is_trigger] * _HASH_RANGE + hashes[positions[is_trigger]],
                prepend=-1,
            )
            != 0
        )
        chunk_starts, chunk_ends = _pieces(
            positions[is_trigger][is_new] + 1, starts, ends, block_sizes
        )
        chars = _ALPHABET_BYTES[
            splitmix64_mix(prefix_sums[chunk_ends] - prefix_sums[chunk_starts])
            >> np.uint64(58)
        ]
        encoded = chars.tobytes().decode()
        bounds = np.searchsorted(chunk_ends, ends, "right").tolist()
        return [encoded[start:stop] for start, stop in pairwise([0, *bounds])]

    parts = zip(
        block_sizes.tolist(),
        build_signatures(block_sizes),
        build_signatures(2 * block_sizes),
    )
    return [f"{block}:{fine}:{coarse}" for block, fine, coarse in parts]


def _pieces(
    boundaries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    block_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all chunks, given the content-defined boundaries."""

    def locate_chunks(chunk_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_ids = np.searchsorted(starts, chunk_starts, "right") - 1
        return text_ids, np.minimum(
            np.append(chunk_starts, ends[-1])[1:], ends[text_ids]
        )

    segment_starts = np.union1d(starts, boundaries)
    text_ids, segment_ends = locate_chunks(segment_starts)
    max_lengths = MAX_CHUNK_BLOCKS * block_sizes[text_ids]
    counts = -((segment_starts - segment_ends) // max_lengths)
    offsets = concat_ranges(np.zeros_like(counts), counts) * np.repeat(
        max_lengths, counts
    )
    chunk_starts, text_ids = np.repeat(segment_starts, counts) + offsets, np.repeat(
        text_ids, counts
    )
    chunk_starts = chunk_starts[
        np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids) < MAX_PIECES
    ]
    return chunk_starts, locate_chunks(chunk_starts)[1]


def compute_similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the similarity score for each pair of fingerprints."""
    left_parts = pc.extract_regex(left, _FINGERPRINT_PATTERN)
    right_parts = pc.extract_regex(right, _FINGERPRINT_PATTERN)
    block_sizes = [
        pc.struct_field(parts, "block").cast(pa.int64())
        for parts in (left_parts, right_parts)
    ]
    common_size = pc.max_element_wise(*block_sizes, skip_nulls=False)

    def select_signature(parts: pa.Array, size: pa.Array) -> pa.Array:
        coarse = pc.if_else(
            pc.equal(pc.add(size, size), common_size),
            pc.struct_field(parts, "coarse"),
            "",
        )
        return pc.if_else(
            pc.equal(size, common_size), pc.struct_field(parts, "fine"), coarse
        )

    scores = _signature_similarity(
        *map(select_signature, (left_parts, right_parts), block_sizes)
    )
    return pc.if_else(
        pc.is_valid(common_size), pc.if_else(pc.equal(left, right), 1.0, scores), None
    )


def _signature_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Score all signature pairs at once, packing each edit distance table column into a uint64.

    Uses the bit-parallel recurrence from Hyyrö, "Bit-parallel LCS-length computation revisited",
    2004: the insertion/deletion distance counts the chunks outside a longest common subsequence.
    """
    (left_chars, left_lengths), (right_chars, right_lengths) = _to_char_matrix(
        left
    ), _to_char_matrix(right)
    pair_ids, bit = np.arange(len(left)), np.uint64(1)
    position_masks = np.zeros((len(left), 128), np.uint64)
    for pos, characters in enumerate(left_chars):
        position_masks[pair_ids, characters] |= bit << np.uint64(pos)
    position_masks[:, 0] = 0

    unmatched = np.full(len(left), ~np.uint64(0))
    runs = np.zeros((MIN_COMMON_SUBSTRING, len(left)), np.uint64)
    seen_runs = runs.copy()
    for characters in right_chars:
        match_mask = position_masks[pair_ids, characters]
        new_matches = unmatched & match_mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
        runs[1:], runs[0] = (runs[:-1] << bit) & match_mask, match_mask
        seen_runs |= runs

    lcs_length = (
        np.unpackbits((~unmatched).view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=1, dtype=np.int64)
    )
    min_run_length = np.clip(
        np.minimum(left_lengths, right_lengths) // 2, 1, MIN_COMMON_SUBSTRING
    )
    total_length = np.maximum(left_lengths + right_lengths, 1)
    distance = total_length - 2 * lcs_length
    return np.where(
        seen_runs[min_run_length - 1, pair_ids] > 0, 1 - distance / total_length, 0.0
    )


def _to_char_matrix(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded character matrix with one row per position, and the signature lengths."""
    padded = np.array(signatures.fill_null("").to_pylist(), f"S{MAX_PIECES}")
    characters = padded.view(np.uint8).reshape(-1, MAX_PIECES)
    return characters.T, np.count_nonzero(characters, axis=1)
