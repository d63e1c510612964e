"""BPE encoding by dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's text on its own yields the same two tokens (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). So among the tokens that an Aho-Corasick automaton
matches at the end of a prefix, exactly one is compatible with the last token of the preceding
text. Encoding takes linear time, even for long text without spaces.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.llm.memo import PairCache
from ledgerwatch.llm.piece_model import BYTE, NORMAL, SPACE_MARK, SentencePieceModel

_PAIR_CACHE_SIZE = 1 << 18

# Longer words are too rare to benefit from vectorisation and are faster to encode individually.
_SHORT_WORD_LENGTH = 64


class PrefixEncoder:
    """Word encoder that gives the same output as greedy BPE merging without running the merges.

    Attributes:
        tokens: Token id of each piece that is reachable through merges.
        byte_tokens: Token id of each byte, used as a fallback for out-of-vocabulary characters.
    """

    def __init__(self, model: SentencePieceModel):
        self._pieces = model.pieces
        normal_ids = [token for token, kind in enumerate(model.kinds) if kind == NORMAL]
        self._costs = {
            model.pieces[token]: -model.scores[token] for token in normal_ids
        }
        if not set("".join(self._costs)) <= self._costs.keys():
            raise ValueError("Every character of a piece must be a piece itself")
        byte_ids = [token for token, kind in enumerate(model.kinds) if kind == BYTE]
        self.byte_tokens = sorted(byte_ids, key=model.byte_of)

        self._histories = {
            token: self._merge_history(model.pieces[token]) for token in normal_ids
        }
        self.tokens = {
            model.pieces[token]: token for token in normal_ids if self._histories[token]
        }
        self._automaton = ahocorasick.Automaton()
        for piece, token in self.tokens.items():
            self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self.stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word of any length. Spaces must already be `SPACE_MARK`."""
        table, end, reversed_ids = self.last_tokens(word), len(word), []
        while end:
            token = table[end]
            if token is None:
                end -= 1
                reversed_ids += [
                    self.byte_tokens[byte] for byte in reversed(word[end].encode())
                ]
            else:
                end -= len(self._pieces[token])
                reversed_ids.append(token)
        return reversed_ids[::-1]

    def last_tokens(self, text: str) -> list[int | None]:
        """Return the last token of each prefix, indexed by prefix length.

        The entry is None if the prefix ends in an out-of-vocabulary character.
        """
        table: list[int | None] = [None] * (len(text) + 1)
        is_compatible = self._is_compatible
        for end, (token, length) in self._automaton.iter(text):
            if table[end + 1] is None:
                prev_token = table[end + 1 - length]
                if prev_token is None or is_compatible(prev_token, token):
                    table[end + 1] = token
        return table

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the cost of each merge that builds a piece, with its pre-merge first and last symbols.

        Returns None if the piece is not reachable by merging its characters.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            costs = [
                self._costs.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            if (cost := min(costs)) == math.inf:
                return None
            history.append((cost, symbols[0], symbols[-1]))
            index = costs.index(cost)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*history, (math.inf, piece, piece)]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Replays both merge histories and checks that no merge across the token boundary ever takes
        priority. Ties in cost go to the leftmost merge.
        """
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        left_cost, _, last = next(left_steps)
        right_cost, first, _ = next(right_steps)
        while True:
            boundary_cost = self._costs.get(last + first, math.inf)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if right_cost < left_cost:
                right_cost, first, _ = next(right_steps)
            elif left_cost < math.inf:
                left_cost, _, last = next(left_steps)
            else:
                return True


class BatchEncoder:
    """Vectorised encoder that fills the prefix tables for all distinct words in a batch of texts.

    Automaton states are the prefixes of pieces. State transitions and token pair compatibility
    are computed lazily and cached.
    """

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._single = PrefixEncoder(model)
        tokens = self._single.tokens
        # Words can be encoded independently only if no piece crosses a word boundary.
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in tokens
        )
        self._prefixes = sorted(
            {piece[:n] for piece in tokens for n in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}

        self._no_token = sentinel = len(model.pieces)
        self._longest = np.array(
            [_lookup_longest_suffix(p, tokens, sentinel) for p in self._prefixes]
        )
        self._shorter = np.array(
            [_lookup_longest_suffix(p[1:], tokens, sentinel) for p in model.pieces]
        )
        self._lengths = np.array([*map(len, model.pieces), 1])
        self._byte_tokens = np.array(self._single.byte_tokens, np.int32)
        self._next_states, self._clashes = PairCache(self._next_state), PairCache(
            self._clash
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the int32 token ids of each full text, wrapped in the BOS and EOS ids."""
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        flat_ids = ids.values.to_numpy()
        id_offsets = ids.offsets.to_numpy()[text_offsets]
        bos, eos = np.array([[self._model.begin_id], [self._model.end_id]], np.int32)
        return [
            np.concatenate([bos, flat_ids[a:b], eos], dtype="<i4")
            for a, b in pairwise(id_offsets)
        ]

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the offset of each text's first word."""
        prefix = " " if self._model.adds_space else ""
        encoded = [
            (text and prefix + text).replace(SPACE_MARK, " ").encode() for text in texts
        ]
        data = b"".join(encoded)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = pa.py_buffer(starts), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
        return words, np.searchsorted(starts, text_starts)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        words = pc.replace_substring(words, " ", SPACE_MARK)
        is_long = pc.utf8_length(words).to_numpy() > _SHORT_WORD_LENGTH
        short_ids = self._short_word_ids(words.filter(~is_long))
        long_ids = pa.array(
            map(self._single.encode, words.filter(is_long).to_pylist()), short_ids.type
        )
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def _short_word_ids(self, words: pa.Array) -> pa.Array:
        text = "".join(words.to_numpy(zero_copy_only=False))
        offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
        table = self._last_tokens(
            np.frombuffer(text.encode("utf-32-le"), "<i4"), offsets
        )

        # Emit each token at the first byte of its last character, and fallback tokens at every byte.
        data = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        is_fallback = (table == self._no_token)[char_indices]
        emit_positions = np.flatnonzero(
            is_fallback | is_lead_byte & self._token_ends(table, offsets)[char_indices]
        )
        ids = np.where(
            is_fallback[emit_positions],
            self._byte_tokens[data[emit_positions]],
            table[char_indices[emit_positions]],
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(char_indices[emit_positions], offsets), ids
        )

    def _last_tokens(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the word prefix ending at each character; `offsets` delimits words."""
        table = np.full(len(code_points), self._no_token, np.int32)
        starts = offsets[:-1]
        stops = offsets[1:]
        states = np.zeros(len(offsets) - 1, np.int32)
        for pos in range(np.diff(offsets).max(initial=0)):
            is_active = starts + pos < stops
            starts = starts[is_active]
            stops = stops[is_active]
            indices = starts + pos
            states = self._next_states(states[is_active], code_points[indices])
            tokens = self._longest[states]
            while len(indices):
                table[indices] = tokens
                lengths = self._lengths[tokens]
                non_initial = np.flatnonzero(lengths <= pos)
                conflicts = self._clashes(
                    table[indices[non_initial] - lengths[non_initial]],
                    tokens[non_initial],
                )
                incompatible = non_initial[conflicts > 0]
                indices = indices[incompatible]
                tokens = self._shorter[tokens[incompatible]]
        return table

    def _token_ends(self, table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that end a token, by backtracking from each word's end."""
        is_end = np.zeros(len(table), bool)
        starts, indices = offsets[:-1], offsets[1:] - 1
        while len(indices):
            is_end[indices] = True
            indices = indices - self._lengths[table[indices]]
            is_active = indices >= starts
            starts = starts[is_active]
            indices = indices[is_active]
        return is_end

    def _next_state(self, state: int, code_point: int) -> int:
        return _lookup_longest_suffix(
            self._prefixes[state] + chr(code_point), self._states, 0
        )

    def _clash(self, left: int, right: int) -> bool:
        return self._no_token not in (left, right) and not self._single.stay_apart(
            left, right
        )


def _lookup_longest_suffix(text: str, ids: Mapping[str, int], default: int) -> int:
    while text and text not in ids:
        text = text[1:]
    return ids.get(text, default)
