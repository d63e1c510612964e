"""Bag-of-words feature extraction for text classifiers, using words and their prefixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.llm.characters import CharacterClassifier, to_code_points

_STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class FeatureCounts:
    """Sparse feature counts for a batch of texts, in COO format, sorted by text and feature.

    Attributes:
        owners, numbers, counts: Each entry's text index, feature index into `names`, and count.
        lengths: `log1p` of the number of distinct words in each text.
    """

    names: pa.Array
    owners: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def by_text(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Iterate over each text's feature indices, log-scaled counts and log length."""
        offsets = np.searchsorted(self.owners, np.arange(1, len(self.lengths)))
        values = np.log2(1 + self.counts)
        return zip(
            np.split(self.numbers, offsets),
            np.split(values, offsets),
            self.lengths.tolist(),
        )


class FeatureCounter:
    """Counts the features in a batch of texts, optionally restricted to a fixed `vocabulary`.

    Each word counts at most twice per text, so that a page repeating one word has little weight.
    """

    def __init__(self, vocabulary: Sequence[str] | None = None):
        self._letters = CharacterClassifier(r"[^\W\d_]")
        self._known = None if vocabulary is None else pa.array(vocabulary, pa.string())

    def __call__(self, texts: Sequence[str]) -> FeatureCounts:
        tokens = pc.ascii_split_whitespace(
            pa.array(map(self._only_letters, texts), pa.string())
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        parent_indices = pc.list_parent_indices(tokens).filter(is_word)
        text_ids, word_ids, counts = _count_pairs(
            parent_indices.to_numpy(), words.indices.to_numpy()
        )
        lengths = np.log1p(np.bincount(text_ids, minlength=len(texts)))

        features = _extract_features(words.dictionary)
        names = features.drop_null().unique() if self._known is None else self._known
        feature_lookup = pc.index_in(features, names).fill_null(-1).to_numpy()
        text_ids, word_ids = (
            np.repeat(ids, np.minimum(counts, 2)) for ids in (text_ids, word_ids)
        )
        feature_ids = feature_lookup.reshape(1 + len(_STEM_LENGTHS), -1).take(
            word_ids, axis=1
        )
        text_ids, is_known = (
            np.broadcast_to(text_ids, feature_ids.shape),
            feature_ids >= 0,
        )
        return FeatureCounts(
            names, *_count_pairs(text_ids[is_known], feature_ids[is_known]), lengths
        )

    def _only_letters(self, text: str) -> str:
        code_points = to_code_points(text)
        (is_letter,) = self._letters(code_points)
        return (
            np.maximum(code_points * is_letter, ord(" ")).tobytes().decode("utf-32-le")
        )


def _extract_features(words: pa.Array) -> pa.Array:
    """Return the words with a trailing space, then their stems by length (null if too short)."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.if_else(lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None)
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *stems])


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and their counts. Values must be below 2**31."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts
