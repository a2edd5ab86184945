"""A blocked Bloom filter built and probed with native Spark expressions.

All bits of a key lie in one 64-bit block (Putze et al., 2007), so a probe is one array access.
Filters are sized at two to four bytes per key, for a false positive rate below 0.5%.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 128 MB, which is enough for 67 million keys. More keys only raise the false positive rate.
MAX_BLOCKS = 1 << 24
_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 5
_BLOCKS_PER_PAGE = 256


class BloomFilter(NamedTuple):
    """A Bloom filter whose ``blocks`` are a scalar subquery, sent to each executor only once."""

    blocks: Column
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS) -> "BloomFilter":
        """Build a filter from ``keys_df``, which is scanned twice and should be cheap to read."""
        n_blocks = min(max_blocks, _compute_block_count(keys_df.count()))
        key_hash = F.xxhash64(*keys_df.columns)
        masks = keys_df.select(
            _block_index(key_hash, n_blocks).alias("id"),
            _bit_mask(key_hash).alias("bits"),
        )
        empty_blocks = keys_df.sparkSession.range(n_blocks).withColumn("bits", F.lit(0))
        blocks = (
            masks.union(empty_blocks).groupBy("id").agg(F.bit_or("bits").alias("bits"))
        )
        ordered_bits = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
        page_id = F.expr(f"id div {_BLOCKS_PER_PAGE}")
        pages = blocks.groupBy(page_id).agg(ordered_bits).toDF("id", "bits")
        return cls(pages.agg(F.flatten(ordered_bits)).scalar(), n_blocks)

    def might_contain(self, *key_cols: Column | str) -> Column:
        """Test membership, with possible false positives. Key types must match the filter's."""
        if not self.n_blocks:
            return F.lit(False)
        key_hash = F.xxhash64(*key_cols)
        block = F.get(self.blocks, _block_index(key_hash, self.n_blocks).cast("int"))
        return F.bitwise_not(block).bitwiseAND(_bit_mask(key_hash)) == 0


def _compute_block_count(n_keys: int) -> int:
    """Return a power-of-two block count, so similarly sized filters reuse generated code."""
    return (
        max(_BLOCKS_PER_PAGE, 1 << (n_keys // _KEYS_PER_BLOCK).bit_length())
        if n_keys
        else 0
    )


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_blocks


def _bit_mask(key_hash: Column) -> Column:
    """Return the key's bit mask within its block, using six hash bits per bit position."""
    positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
