"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Scaling from
n to m shards moves the minimum possible fraction of rows, (m - n) / m, and only into the new shards.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.numbering import with_row_number

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Vectorised over all keys, with about ln(n_shards) jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        next_shard = np.floor(
            (shards[active] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        )
        in_range = next_shard < n_shards
        active, state = active[in_range], state[in_range]
        shards[active] = next_shard[in_range]
    return shards


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the zero-based shard for column ``key``. Keys are hashed as strings, so type widening moves no rows."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return F.arrow_udf(compute_shards, "int")(_key_hash(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by key hash, which interleaves the sources, and are numbered without collecting a shard in
    one task. Rows with equal keys, including null keys, get the same shard and adjacent slots. Other columns do
    not affect the assignment and pass through unchanged unless an output column has the same name. Empty input
    gives empty output.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    return with_row_number(sharded_df, ["shard"], [_key_hash(key), key], "slot")


def find_rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding from ``n_shards`` to ``new_n_shards``.

    Adds ``shard`` (old) and ``grown_shard`` (new). Rows with equal keys, including null keys, move together. Other
    columns pass through unchanged unless an output column has the same name. Empty input gives empty output.
    """
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, n_shards),
            "grown_shard": shard_for_key(key, new_n_shards),
        }
    )
    return sharded_df.filter("shard != grown_shard")


def write_shards(df: DataFrame, n_shards: int, path: str, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order.

    All rows are written, including duplicates and null keys. An existing ``shard`` column is overwritten, and all
    other columns are preserved. Empty input produces a directory with no data files.
    """
    sort_cols = ["shard", _key_hash(key), key]
    # Salt with a row hash so that a hot key can spread over several tasks. Spark cannot hash maps or variants.
    salt = F.xxhash64(
        *(
            F.col("row")[name]
            for name, dtype in df.dtypes
            if not re.search(r"\b(map<|variant)", dtype)
        )
    )
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    keyed_df = sharded_df.select(
        F.struct(*sort_cols).alias("order"), F.struct("*").alias("row")
    )
    partitioned_df = keyed_df.repartitionByRange("order", salt).select("row.*")
    partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        path
    )


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))
