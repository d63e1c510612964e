"""Restore obfuscated words using a noisy-channel model.

The model assumes an ordinary word was obfuscated by substituting look-alike characters, masking
vowels with asterisks, inserting separators or repeating letters. The possible decodings of a
candidate chunk form a lattice. Viterbi decoding finds the path that minimises the sum of the
channel (obfuscation) cost and the character language model cost. Costs are negative natural log
probabilities.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.characters import CharacterClassifier, to_code_points
from ledgerwatch.llm.tasks import slice_by_bytes

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# Maps Cyrillic and Greek letters to the Latin letters they resemble in upper or lower case.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
}

# Separators inserted between letters: punctuation, the soft hyphen and zero-width characters.
SEPARATOR_CHARS = "._*-\N{SOFT HYPHEN}\N{ZWSP}\N{ZWNJ}\N{ZWJ}"

# The model's alphabet has 32 symbols: the word boundary, a-z, and five buckets for other letters.
_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _BITS
_NUM_NGRAMS = _NUM_SYMBOLS**_ORDER
_CONTEXT_MASK = _NUM_NGRAMS // _NUM_SYMBOLS - 1
_SMOOTHING = 8.0

_SWAP_COST = 1
_INNER_SIGN_COST = 6
_OUTER_SIGN_COST = 1.5
_REAL_GAP_COST = 3
_DOUBLING_COST = 2
_MASKED_VOWEL_CANDIDATES = [(vowel, _SWAP_COST) for vowel in "aeiou"]

_SIGN = r"[\w@$!|+]"
_GAP = f"[{re.escape(SEPARATOR_CHARS)}]"
_SPACER = f"[ {re.escape(SEPARATOR_CHARS)}]"
_JOINER = f"[!|+{re.escape(SEPARATOR_CHARS)}]"
_NO_LETTER = r"[\d@$_]"
_FOREIGN = f"[{''.join(HOMOGLYPHS)}]"
_SPACING = f"{_SPACER}{{1,3}}"

# Treat underscores only as separators here; also matching them as word characters would cause
# catastrophic backtracking on a run of them.
_SPACED_WORD = rf"(?:(?!_){_SIGN}{_SPACING}){{2,}}[\w@$](?![\w@$])"
_MIXED_SCRIPTS = f"{_FOREIGN}(?:[a-z]|(?<=[a-z].))"
_OBFUSCATION_MARKER = (
    rf"{_NO_LETTER}|{_JOINER}\w|{_MIXED_SCRIPTS}|(\w)\1(?:\1|(\w)\2(\w)\3)"
)
_OBFUSCATED_WORD = rf"{_SIGN}*?(?:{_OBFUSCATION_MARKER}){_SIGN}*(?:{_GAP}{_SIGN}+)*"
# Consume a table divider in one match, to avoid retrying `_SPACED_WORD` at each of its characters.
_DIVIDER_LINE = rf"(?:[!|+]{_SPACING}){{3,}}"
_CANDIDATE_PATTERN = rf"(?<!{_SIGN})(?:(?=.{_SPACING})(?:{_SPACED_WORD}|{_DIVIDER_LINE})|{_OBFUSCATED_WORD})"

_CACHED_CHUNKS, _CACHED_CHUNK_LENGTH = 1 << 16, 64


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the character 4-grams in the `text` column, returning a fixed-size array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][part]
            for batch in batches
            for part in slice_by_bytes(batch["text"])
        )
        counts = count_ngrams_local(
            " ".join(part.drop_null().to_pylist()) for part in texts
        )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "gram bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_NGRAMS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return counts


def count_ngrams_local(texts: Iterable[str]) -> np.ndarray:
    """Compute `count_ngrams` for in-memory texts. The context resets at each word boundary."""
    symbol_table = np.array(
        [_encode_symbol(chr(code)) for code in range(0x10000)], np.int32
    )
    counts = np.zeros(_NUM_NGRAMS, np.int64)
    for text in texts:
        symbols = symbol_table.take(to_code_points(f"   {text.lower()} "), mode="clip")
        prev3, prev2, prev1, current = (
            symbols[i : i - 3 or None] for i in range(_ORDER)
        )
        prev2 = prev2 * (prev1 > 0)
        prev3 = prev3 * (prev2 > 0)
        ngrams = ((prev3 << _BITS | prev2) << _BITS | prev1) << _BITS | current
        counts += np.bincount(ngrams, minlength=_NUM_NGRAMS)
    counts[0] = 0
    return counts


def compute_ngram_costs(counts: np.ndarray) -> np.ndarray:
    """Compute the cost of each symbol given each context, smoothed with lower-order n-grams."""
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _ORDER + 1):
        observed = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        probs = (observed + _SMOOTHING * probs) / (
            observed.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return -np.log(probs).astype(np.float32).ravel()


class ObfuscationDetector:
    """Finds potentially obfuscated words, i.e. the chunks of a text that match `pattern`.

    Candidates are rare, so a vectorised prefilter first finds the possible start positions, and
    the regex runs only at those.
    """

    def __init__(self) -> None:
        self.pattern = re.compile(_CANDIDATE_PATTERN)
        char_classes = _SIGN, r"\w", _SPACER, _JOINER, _NO_LETTER, _FOREIGN, "[a-z]"
        self._classes = CharacterClassifier(*char_classes)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        cursor = 0
        for start in self._possible_starts(text):
            if start >= cursor and (match := self.pattern.match(text, start)):
                cursor = match.end()
                yield start, cursor

    def _possible_starts(self, text: str) -> list[int]:
        def shift(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return values[1 + offset : 1 + offset + len(text)]

        # Pad with newlines, which match no class, to allow a lookbehind of 1 and lookahead of 5.
        code_points = to_code_points("\n" + text + "\n" * 5)
        token_char, word_char, spacer, joiner, non_letter, homoglyph, latin = (
            self._classes(code_points)
        )
        repeated = word_char[:-1] & (code_points[:-1] == code_points[1:])
        flagged = shift(non_letter) | shift(joiner) & shift(word_char, 1)
        flagged |= shift(homoglyph) & (shift(latin, -1) | shift(latin, 1))
        flagged |= shift(repeated) & (
            shift(repeated, 1) | shift(repeated, 2) & shift(repeated, 4)
        )

        before_isolated = spacer[:-2] & token_char[1:-1] & spacer[2:]
        isolated_ahead = (
            shift(before_isolated, 1)
            | shift(before_isolated, 2)
            | shift(before_isolated, 3)
        )
        is_start = ~shift(token_char, -1)
        flagged |= is_start & shift(token_char) & shift(spacer, 1) & isolated_ahead

        starts = np.flatnonzero(is_start)
        return starts[
            np.searchsorted(starts, np.flatnonzero(flagged), side="right") - 1
        ].tolist()


class Deobfuscator:
    """Replaces each potentially obfuscated chunk of a text with its most likely decoding.

    The text is first lowercased and NFKC-normalised, which folds full-width and styled letters.
    """

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._suspects = ObfuscationDetector()
        self._cached_reading = lru_cache(_CACHED_CHUNKS)(self.best_reading)

    def restore(self, text: str) -> str:
        text = unicodedata.normalize("NFKC", text).lower()
        pieces, cursor = [], 0
        for start, end in self._suspects.spans(text):
            is_cacheable = end - start <= _CACHED_CHUNK_LENGTH
            decode = self._cached_reading if is_cacheable else self.best_reading
            pieces += text[cursor:start], decode(text[start:end])
            cursor = end
        return "".join([*pieces, text[cursor:]])

    def best_reading(self, chunk: str) -> str:
        """Return the lowest-cost decoding of a chunk, or the chunk itself if it has no letters."""
        if not any(map(str.isalpha, chunk)):
            return chunk
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in (*build_lattice(chunk), [(" ", 0)]):
            next_states: dict[int, tuple[float, tuple | None]] = {}
            for context, (path_cost, path) in states.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.read(context, candidate)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_states
                        or cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = cost, (path, candidate)
            states = next_states

        path, backtrace = states[0][1][0], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))

    def read(self, context: int, characters: str) -> tuple[int, float]:
        """Return the context after `characters` and their cost. Context 0 is a word boundary."""
        cost = 0.0
        for symbol in map(_encode_symbol, characters):
            if ngram := context << _BITS | symbol:
                cost += self._costs[ngram]
            context = ngram & _CONTEXT_MASK if symbol else 0
        return context, cost


def build_lattice(chunk: str) -> list[list[tuple[str, float]]]:
    """Return the candidate decodings and channel costs for each run of identical characters."""
    runs = ["".join(run) for _, run in groupby(chunk)]
    lattice = []
    for i, run in enumerate(runs):
        char, is_inner = run[0], 0 < i < len(runs) - 1
        if char in SEPARATOR_CHARS or char == " ":
            masked_vowels = _MASKED_VOWEL_CANDIDATES if run == "*" else []
            lattice.append(
                [("", 0), (run, _REAL_GAP_COST), *masked_vowels]
                if is_inner
                else [(run, 0)]
            )
            continue
        # A double letter can expand to a run of length n in n - 1 ways, a single letter in one.
        single_cost = math.log(len(run) - 1) if len(run) > 2 else _DOUBLING_COST
        length_costs = {1: 0} if len(run) == 1 else {1: single_cost, 2: 0}
        letters, cost = (
            (LEET_SUBSTITUTIONS[char], _SWAP_COST)
            if char in LEET_SUBSTITUTIONS
            else (char, 0)
        )
        letters += HOMOGLYPHS.get(char, "")
        candidates = [
            (letter * n, cost + penalty)
            for letter in letters
            for n, penalty in length_costs.items()
        ]
        if char in LEET_SUBSTITUTIONS:
            candidates.append((run, _INNER_SIGN_COST if is_inner else _OUTER_SIGN_COST))
        lattice.append(candidates)
    return lattice


def _encode_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else 0
