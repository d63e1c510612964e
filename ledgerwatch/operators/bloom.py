"""A blocked Bloom filter stored as a table, so it can scale beyond one machine's memory.

Each block has eight 64-bit words (Putze, Sanders and Singler, "Cache-, hash- and space-efficient
Bloom filters", 2007). An id sets one bit in each word of one block, so a membership test is an
equi-join on the block index. The false positive rate is about 1 in 500.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerwatch.operators.joins import lookup_join

BITS_PER_ID = 14

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]

BLOOM_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["block_count", "block", *_WORD_COLUMNS]
)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column's values, sized by the row count."""
    block_count = 1 + df.count() * BITS_PER_ID // (64 * len(_WORD_COLUMNS))
    word_aggs = [
        expr(f"bit_or({_bit_mask_sql(column, word)}) AS {word}")
        for word in _WORD_COLUMNS
    ]
    blocks_df = df.groupBy(
        expr(f"{_block_index_sql(column, block_count)} AS block")
    ).agg(*word_aggs)
    return blocks_df.selectExpr(f"{block_count}L AS block_count", "*")


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag for whether each row's value may be in the filter, with no false negatives."""
    first_row = bloom_df.select("block_count").first()
    block_index = expr(
        _block_index_sql(column, first_row.block_count if first_row else 1)
    )
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(column, word)}) != 0" for word in _WORD_COLUMNS
    )
    joined_df = lookup_join(df.withColumn("block", block_index), bloom_df, ["block"])
    return joined_df.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {output_col}"
    )


def _block_index_sql(column: str, block_count: int) -> str:
    return f"pmod(xxhash64({column}), {block_count})"


def _bit_mask_sql(column: str, word: str) -> str:
    """Build SQL for a word's one-bit mask. Each word uses a different six bits of a second hash."""
    return f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * _WORD_COLUMNS.index(word)}) & 63))"
