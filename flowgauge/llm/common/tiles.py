"""Run all-pairs comparisons within each group, in tasks of bounded size.

A small group is a single tile. A large group is hash-partitioned into blocks, with one tile for
each pair of blocks, including each block paired with itself. Every pair of members is therefore
compared exactly once, regardless of group size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.common.arrays import Batches, rebatch_by_key
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.sizes import shuffle_partitions, spread_by
from flowgauge.sources.files import ScratchTables

# Once a group has tiles for every task, its blocks grow up to this factor before more are added.
_BLOCK_GROWTH = 8
_MAX_BROADCAST_GROUPS = 1_000_000


def assign_tiles(
    df: DataFrame,
    group_col: str,
    scratch: ScratchTables,
    block_weight: int,
    *,
    weight: Column | None = None,
    settled: Column | None = None,
    weigh_one_in: int = 1,
) -> DataFrame:
    """Replicate rows to their tiles, replacing the numeric `group_col` with `tile` and `side`.

    Rows are identified by the long column `member`, and `weight` defaults to 1. Two members that
    are both `settled` need not be compared. Set `weigh_one_in` to estimate group weights from a
    1-in-N sample of members. Sampling only affects tile sizes and cannot be combined with `settled`.
    """
    if settled is not None and weigh_one_in > 1:
        raise ValueError("groups with settled members must be weighed in full")
    weight = F.lit(1) if weight is None else weight
    settled = F.lit(False) if settled is None else settled
    target_blocks = math.ceil(2 * math.sqrt(shuffle_partitions(df.sparkSession)))

    def estimate_blocks(condition: Column) -> Column:
        base_blocks = (
            F.sum(F.when(condition, weight).otherwise(0)) * weigh_one_in / block_weight
        )
        return F.ceil(
            F.greatest(
                base_blocks / _BLOCK_GROWTH, F.least(base_blocks, F.lit(target_blocks))
            )
        ).cast("int")

    block_counts = (
        df.where(F.pmod(F.hash("member"), F.lit(weigh_one_in)) == 0)
        .groupBy(group_col)
        .agg(
            estimate_blocks(~settled).alias("open_blocks"),
            estimate_blocks(settled).alias("settled_blocks"),
            (estimate_blocks(F.lit(True)) > 1).alias("is_large"),
        )
    )
    large_groups = scratch.table(
        block_counts.where("is_large").drop("is_large"), "large-groups"
    )
    if large_groups.count() <= _MAX_BROADCAST_GROUPS:
        with_block_counts = df.join(F.broadcast(large_groups), group_col, "left")
    else:
        with_block_counts = join_lookup(df, large_groups, group_col, "left")

    is_small = F.col("open_blocks").isNull()
    open_blocks = F.col("open_blocks")
    member_hash = F.xxhash64("member")
    block_id = F.when(
        settled, open_blocks + F.pmod(member_hash, "settled_blocks")
    ).otherwise(F.pmod(member_hash, open_blocks))
    num_partners = (
        F.when(is_small, 1)
        .when(settled, open_blocks)
        .otherwise(open_blocks + F.col("settled_blocks"))
    )
    tile_id = F.xxhash64(
        group_col, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        with_block_counts.withColumn(
            "block", F.when(is_small, 0).otherwise(block_id).cast("int")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            F.when(is_small, F.col(group_col)).otherwise(tile_id).alias("tile"),
            F.signum(F.col("block") - F.col("partner")).cast("byte").alias("side"),
            *(name for name in df.columns if name != group_col),
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to batches that contain only complete tiles."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(compare_fn, rebatch_by_key(batches, "tile"))

    return (
        spread_by(tiled_df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def should_compare_in_tile(
    left_sides: np.ndarray, right_sides: np.ndarray
) -> np.ndarray:
    """Check whether two rows of a tile should be compared in this tile rather than in another."""
    return left_sides + right_sides == 0
