"""Bloom filters that prune non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martwright.operators.skew import semi_join_filter

# A Bloom filter holds at most 2 ** 19 64-bit words, regardless of the number of keys.
_ADDRESS_BITS = 19
_BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over the rows of `keys`, stored as a table that is always small enough to broadcast.

    Matching is null-safe and has no false negatives. The false positive rate grows with the number
    of keys, so follow it with an exact join wherever false positives matter.
    """

    def __init__(self, keys: DataFrame):
        key_hash = xxhash64(*(col(name).cast("string") for name in keys.columns))
        low_bit = lit(1).cast("long")
        bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", low_bit, offset) for offset in bit_offsets
        )
        key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        word_index = shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS)
        self._words = broadcast(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_bits"))
        )
        self._passes = (word_index == col("_word")) & (
            key_mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return df.join(self._words, self._passes, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter and so cannot match any key."""
        return df.join(self._words, self._passes, "left_anti")


def bloom_semi_join_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Like `semi_join_filter`, for large inputs with few matches. Each side is first Bloom-filtered by the other."""

    def apply_filter(df: DataFrame) -> DataFrame:
        candidates = BloomFilter(keys).passed(df)
        return candidates.transform(
            semi_join_filter(BloomFilter(candidates.select(*keys.columns)).passed(keys))
        )

    return apply_filter
