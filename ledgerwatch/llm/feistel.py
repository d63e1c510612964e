"""Format-preserving encryption of short symbol sequences, as a column expression."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerwatch.llm.expressions import let, make_struct

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating mixed-radix Feistel network with keyed SHA-256 as its round function.

    Each round hashes the symbols at either the even or the odd positions and shifts the others
    by offsets derived from that hash. Subtracting the same offsets in reverse order decrypts, so
    the network is a permutation of the strings of a given format (Bellare, Ristenpart, Rogaway
    and Stegers, "Format-preserving encryption", 2009).

    Attributes:
        tweak: Domain separator that gives each value type its own permutation.
        backwards: Whether to decrypt, i.e. apply the inverse permutation.
    """

    key: str
    tweak: str
    backwards: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of integers, each in the range [0, radix)."""
        rounds = list(range(NUM_ROUNDS))[:: -1 if self.backwards else 1]
        initial_state = zip_with(
            symbols.cast("array<bigint>"),
            radices,
            lambda n, base: make_struct(value=n, base=base),
        )
        return aggregate(lit(rounds), initial_state, self._pass)["value"]

    def _pass(self, state: Column, round_index: Column) -> Column:
        def is_hash_input(pos: Column) -> Column:
            return pos % 2 == round_index % 2

        def shift_digit(digit: Column, pos: Column, digest: Column) -> Column:
            offset = when(is_hash_input(pos), 0).otherwise(
                xxhash64(digest, pos) % digit.base
            )
            value = digit.value - offset if self.backwards else digit.value + offset
            return make_struct(value=pmod(value, digit.base), base=digit.base)

        derived_key = hashlib.sha256(f"{self.tweak}\0{self.key}".encode()).hexdigest()
        input_half = F.filter(state["value"], lambda _, pos: is_hash_input(pos)).cast(
            "array<string>"
        )
        message = concat_ws(",", lit(derived_key), round_index, size(state), input_half)
        return let(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda digit, pos: shift_digit(digit, pos, digest)
            ),
        )
