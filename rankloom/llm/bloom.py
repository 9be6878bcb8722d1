"""A blocked Bloom filter, built and probed using only SQL functions.

All bits of a key fall in one 64-bit block (Putze, Sanders and Singler, 2007), so building the
filter takes one ``bit_or`` aggregation and a probe takes one memory access.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.text import let

BLOCK_BITS = 64
# These two settings give a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
PROBES = 5
MAX_FILTER_BYTES = 16 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    blocks: Column
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame of about ``n_keys`` rows.

        The filter is sent to every task, so its size is capped at ``max_bytes``. Exceeding that
        capacity raises the false positive rate.
        """
        n_blocks = max(
            1, min(-(-n_keys * BITS_PER_KEY // BLOCK_BITS), max_bytes * 8 // BLOCK_BITS)
        )
        key_hash = F.xxhash64(*keys.columns)
        masks = keys.select(
            _block_index(key_hash, n_blocks).alias("block"),
            _bit_mask(key_hash).alias("bits"),
        )
        zero_masks = keys.sparkSession.range(n_blocks).selectExpr(
            "int(id) AS block", "0L AS bits"
        )
        blocks_df = (
            masks.union(zero_masks).groupBy("block").agg(F.bit_or("bits").alias("bits"))
        )
        sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "bits")))
        return cls(blocks_df.agg(sorted_blocks["bits"]).scalar(), n_blocks)

    def sift(self, df: DataFrame, keys_col: str) -> DataFrame:
        """Filter each array in ``keys_col`` to the keys that the Bloom filter might contain."""

        def make_probe(blocks: Column) -> Callable[[Column], Column]:
            def all_bits_set(key_hash: Column) -> Column:
                unset_bits = F.bitwise_not(
                    blocks[_block_index(key_hash, self.n_blocks)]
                )
                return unset_bits.bitwiseAND(_bit_mask(key_hash)) == 0

            return lambda key: let(F.xxhash64(key), all_bits_set)

        # Subqueries are not allowed inside higher-order functions. The optimizer inlines a column
        # that is referenced only once, so the filter is never copied into each row.
        hits = let(
            F.col("_blocks"), lambda blocks: F.filter(keys_col, make_probe(blocks))
        )
        return (
            df.withColumn("_blocks", self.blocks)
            .withColumn(keys_col, hits)
            .drop("_blocks")
        )


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return (F.shiftrightunsigned(key_hash, 32) % n_blocks).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(PROBES)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
