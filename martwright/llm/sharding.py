"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no hash ring or lookup table is needed. Adding
shards moves only the new shards' proportional share of the keys, and keys never move between existing shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from martwright.functions.columns import ColumnOrName
from martwright.llm.numbering import with_row_numbers, slice_sizes, assign_slices
from martwright.llm.tables import pack_row_struct, unpack_row_struct
from martwright.operators.skew import row_hash

# Multiplier of the linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key: the last of its increasing jump targets below `n_shards`."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        keys = keys * _LCG_MULTIPLIER + 1
        target = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = target < n_shards
        active_idx = active_idx[in_range]
        keys = keys[in_range]
        shard_ids[active_idx] = target[in_range]
    return shard_ids


def shard_for_key(key: ColumnOrName, n_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is treated like any other key."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"cannot make {n_shards} shards")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return arrow_udf(jump_hash_batch, "int")(xxhash64(key))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row number within the shard in an order randomised by `seed`.

    Rows with the same key, including null, share a shard and get different slots. Other columns may be of any type and
    are preserved, but existing `shard` or `slot` columns are replaced. Empty input returns no rows.
    """
    sharded = pack_row_struct(df, group=shard_for_key(key, n_shards))
    sliced = assign_slices(
        sharded.withColumn("draw", row_hash(sharded.select("row"), seed))
    )
    return unpack_row_struct(
        with_row_numbers(sliced, slice_sizes(sliced), "slot").withColumnRenamed(
            "group", "shard"
        ),
        "shard",
        "slot",
    )


def find_shard_moves(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding from `n_shards` to `new_n_shards`, with `shard` and `grown_shard`."""
    assignments = pack_row_struct(
        df,
        shard=shard_for_key(key, n_shards),
        grown_shard=shard_for_key(key, new_n_shards),
    )
    return unpack_row_struct(
        assignments.filter(col("shard") != col("grown_shard")), "shard", "grown_shard"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by `shard`. Each file holds consecutive slots."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
