"""Weighted rendezvous hashing of records into shards, using only DataFrame functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.scale.hot_keys import salt_bucket_count
from flowgauge.scale.running import with_running_aggregates

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the highest-scoring shard for a key; shard i gets keys in proportion to `weights[i]`.

    A score depends only on the key and that shard. Adding a shard therefore moves records only into
    it, and a zero weight disables a shard and moves only its records. Null is an ordinary key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard), 64 - _FRACTION_BITS)
        uniform = (bits + 0.5) / 2**_FRACTION_BITS
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, so each shard's pseudorandom order is reproducible on
    any cluster. They are numbered in blocks to avoid sending a whole shard through a single task.

    All rows and columns are preserved, except that existing `shard` or `slot` columns are replaced.
    Rows with equal keys, including null, get adjacent slots in one shard in no particular order.
    """
    block_bits = max(
        salt_bucket_count(records.sparkSession) // len(weights), 1
    ).bit_length()
    sharded = records.select(
        F.struct("*").alias("record"),
        F.col(key).alias("key"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.xxhash64(key).alias("rank"),
        F.lit(1).alias("one"),
    )
    numbered = with_running_aggregates(
        sharded,
        {"number": "one"},
        order=["rank", "key"],
        block=F.shiftright("rank", 64 - block_bits),
        keys=["shard"],
    )
    slot = F.col("number") - 1
    record = F.col("record").withField("shard", F.col("shard")).withField("slot", slot)
    return numbered.select(record.alias("record")).select("record.*")


def write_shards(
    records: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    sharded = assign_shards(records, weights, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path, mode="errorifexists")
