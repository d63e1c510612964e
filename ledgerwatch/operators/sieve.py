"""Bloom filter for pruning a large table by the keys of a smaller one, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerwatch.operators.joins import union_all
from ledgerwatch.sources.scratch import snapshot

MAX_WORDS = 1 << 22
"""Maximum number of (word index, bits) rows in a Bloom filter, which bounds its broadcast size."""


class KeyBloomFilter:
    """A Bloom filter of bounded size in which each key sets three bits of one 64-bit word.

    There are no false negatives. The false positive rate is about 1 in 10,000 with a million
    keys, and 1 in 20 with thirty million. Only non-zero words are stored.
    """

    def __init__(self, *wanted: DataFrame):
        """Build the filter from single-column DataFrames of keys hashed with `bloom_key_sql`."""
        keys_df = union_all(df.toDF("key") for df in wanted)
        keys_by_word = keys_df.groupBy(expr(f"{_word_index_sql('key')} AS word"))
        self._words = snapshot(
            keys_by_word.agg(expr(f"bit_or({_bits('key')}) AS bits"))
        )

    def passing(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows for which at least one key may be in the filter."""
        joined_df, conditions = df, []
        for index, key in enumerate(keys):
            words_df = broadcast(self._words.toDF(f"_word_{index}", f"_bits_{index}"))
            joined_df = joined_df.join(
                words_df, expr(f"{_word_index_sql(key)} = _word_{index}"), "left"
            )
            conditions.append(f"(~_bits_{index} & {_bits(key)}) = 0")
        return joined_df.filter(" OR ".join(conditions)).select(df.columns)


def bloom_key_sql(kind: str, *values: str) -> str:
    """Return SQL that hashes values into a Bloom filter key, namespaced by `kind`."""
    return f"xxhash64('{kind}', {', '.join(values)})"


def _word_index_sql(key: str) -> str:
    return f"(shiftright({key}, 32) & {MAX_WORDS - 1})"


def _bits(key: str) -> str:
    bit_masks = (
        f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))" for offset in (0, 6, 12)
    )
    return f"({' | '.join(bit_masks)})"
