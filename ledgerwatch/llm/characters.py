"""Vectorised character classification, as an alternative to per-character regex matching."""

from __future__ import annotations

import re
import sys

import numpy as np


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterClassifier:
    """Tests code points for membership in character classes given as regular expressions.

    Each code point is classified on first use and cached as a bitmask with one bit per class.
    """

    def __init__(self, *patterns: str):
        self._tests = {
            1 << bit: re.compile(pattern).match for bit, pattern in enumerate(patterns)
        }
        self._seen = 1 << len(patterns)
        self._bits = np.zeros(sys.maxunicode + 1, np.min_scalar_type(self._seen))

    def __call__(self, code_points: np.ndarray) -> list[np.ndarray]:
        """Return one boolean mask over the code points for each character class."""
        bits = self._bits.take(code_points)
        if not bits.all():
            for code in np.unique(code_points[bits == 0]).tolist():
                class_bits = (
                    bit for bit, matches in self._tests.items() if matches(chr(code))
                )
                self._bits[code] = self._seen + sum(class_bits)
            bits = self._bits.take(code_points)
        return [bits & bit != 0 for bit in self._tests]
