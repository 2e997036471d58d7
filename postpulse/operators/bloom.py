"""A split-block Bloom filter stored as a DataFrame, with one row per non-empty block.

Each value sets one bit in each word of a single block. The filter is built by an aggregation and probed
by a join, so it has no upper size limit. It uses about two bytes per value.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has 8 words of 64 bits. At 32 values per block, the false positive rate is 0.1%.
BLOCK_WORDS = 8
VALUES_PER_BLOCK = 32


def required_blocks(num_values: int) -> int:
    """Return the number of blocks needed for about ``num_values`` distinct values."""
    return max(1, math.ceil(num_values / VALUES_PER_BLOCK))


def build_filter(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from the values in ``column``."""
    word_aggs = (
        F.expr(f"bit_or({_bit_mask_expr(column, word_index)}) AS word_{word_index}")
        for word_index in range(BLOCK_WORDS)
    )
    return df.groupBy(F.expr(_block_index_expr(column, num_blocks))).agg(*word_aggs)


def probe_filter(
    df: DataFrame, column: str, bloom_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_seen``, which is false only if the value in ``column`` is definitely not in the filter."""
    all_bits_set = " AND ".join(
        f"word_{word_index} & {_bit_mask_expr(column, word_index)} != 0"
        for word_index in range(BLOCK_WORDS)
    )
    joined_df = df.selectExpr("*", _block_index_expr(column, num_blocks)).join(
        bloom_df, "block_no", "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS maybe_seen"
    )


def _block_index_expr(column: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({column}), {num_blocks}L) AS block_no"


def _bit_mask_expr(column: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(xxhash64({column}, 'bits'), {6 * word_index}) & 63))"
