"""A word-level suffix automaton that detects repeated substrings in a shard of passages."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_PASSAGE_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """A suffix automaton over the word-level substrings of some passages (Blumer et al., 1985).

    Each state represents the substrings that share the same end positions. The automaton is
    minimal, with at most two states and three transitions per word.

    Attributes:
        moves: Transition table, giving the next state for each state and word.
        links: Suffix links, giving the state of the longest suffix with more end positions.
        depths: The length of each state's longest substring.
        repeated: Whether each state's substrings occur more than once.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    depths: list[int]
    repeated: bytearray

    @classmethod
    def of(cls, passages: Iterable[bytes]) -> SuffixAutomaton:
        automaton = cls([{}], [-1], [0], bytearray([True]))
        last_state = 0
        for passage, count in Counter(passages).items():
            for word in (*passage.split(), _PASSAGE_SEPARATOR):
                last_state = automaton._extend(last_state, word, count > 1)
        return automaton

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        return cls(*pickle.loads(zlib.decompress(data)))

    def to_bytes(self) -> bytes:
        return zlib.compress(pickle.dumps(tuple(self)), level=1)

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, yield the length of the longest match ending there that repeats in the shard."""
        transitions, links, depths, repeated = self
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = depths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            if not repeated[state]:
                state = links[state]
                length = depths[state]
            yield length

    def maximal_spans(self, words: Sequence[bytes], min_words: int) -> list[list[int]]:
        """Return merged `[first, stop]` spans of the repeated substrings of at least `min_words`."""
        spans: list[list[int]] = []
        for stop, length in enumerate(self.matching_statistics(words), 1):
            if length < min_words:
                continue
            if spans and stop - length <= spans[-1][1]:
                spans[-1][1] = stop
            else:
                spans.append([stop - length, stop])
        return spans

    def _extend(self, last_state: int, word: bytes, is_repeated: bool) -> int:
        transitions, links, depths, repeated = self
        new_state = len(transitions)
        transitions.append({})
        links.append(0)
        depths.append(depths[last_state] + 1)
        repeated.append(is_repeated)

        state = last_state
        while (
            state >= 0
            and (target := transitions[state].setdefault(word, new_state)) == new_state
        ):
            state = links[state]
        if state < 0:
            return new_state
        if depths[target] == depths[state] + 1:
            links[new_state] = target
            repeated[target] = True
            return new_state

        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        depths.append(depths[state] + 1)
        repeated.append(True)
        links[target] = links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return new_state
