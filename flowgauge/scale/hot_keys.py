"""Detect hot keys that would overload a single task.

Detection only selects an execution strategy: hot keys are split across many tasks, while other keys
use the regular plan. Every strategy is exact, so a misclassified key affects only performance.
"""

import logging
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowgauge.scale.sizes import shuffle_partitions

logger = logging.getLogger(__name__)

SAMPLE_SEED = 7
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_LANES_PER_PARTITION = 8
# Enough to split a third of a trillion rows into salt buckets of ten million rows each.
_MOST_LANES = 2**15
_CHAINED_ROWS_PER_TASK = 2**18


class HotJoinKeys(NamedTuple):
    """Hot keys grouped by their larger side. `two_sided` is the subset with many rows on both."""

    mostly_left: list
    mostly_right: list
    two_sided: list

    def keys(self) -> list:
        """Return all hot keys."""
        return self.mostly_left + self.mostly_right


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per shuffle partition, to balance the load."""
    return min(_LANES_PER_PARTITION * shuffle_partitions(spark), _MOST_LANES)


def find_hot_keys(rows: DataFrame, key: Column) -> dict:
    """Return estimated row counts for keys that exceed one salt bucket's share of the rows.

    Each such key holds more than 1 / `salt_bucket_count` of the rows, so there are at most
    `salt_bucket_count` of them, regardless of table size.
    """
    hot_key_stats = _sample_hot_keys(rows, key, work=F.count("*"))
    return {row.key: row.sampled / _SAMPLE_FRACTION for row in hot_key_stats}


def find_hot_join_keys(rows: DataFrame, key: Column, is_left: Column) -> HotJoinKeys:
    """Find the keys that would skew a join between the left and right rows.

    A key's cost is the greater of its input and output row counts, so even a small table can have
    hot keys. Rows where `is_left` is null belong to neither side.
    """
    left_count = F.count_if(is_left)
    right_count = F.count_if(~is_left)
    work = F.greatest(
        left_count + right_count, left_count / _SAMPLE_FRACTION * right_count
    )
    hot_key_stats = _sample_hot_keys(
        rows, key, work, left_count.alias("left"), right_count.alias("right")
    )
    joinable = [row for row in hot_key_stats if row.key is not None]
    return HotJoinKeys(
        mostly_left=[row.key for row in joinable if row.left > row.right],
        mostly_right=[row.key for row in joinable if row.left <= row.right],
        two_sided=[row.key for row in joinable if min(row.left, row.right) > 1],
    )


def null_safe_isin(key: Column, values: Collection) -> Column:
    """Test whether `key` is in `values`, which may include null. The result is never null."""
    in_values = key.isin([value for value in values if value is not None])
    return key.isNull() | in_values if None in values else key.isNotNull() & in_values


def reduce_by_key(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations that all group by `key`, among other columns.

    Regular keys are shuffled once for the whole chain. Hot keys are reshuffled at each step, so
    partial aggregation reduces their rows before they reach a single task.

    All steps hold a task's rows in memory at once, at many times their shuffle size. The partition
    count therefore scales with the row count and is set explicitly so Spark does not coalesce it.
    """
    hot_keys = find_hot_keys(rows, F.col(key))
    is_hot = null_safe_isin(F.col(key), hot_keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(rows.count() // _CHAINED_ROWS_PER_TASK + 1, parallelism)
    regular_result = aggregate(rows.where(~is_hot).repartition(num_partitions, key))
    return (
        regular_result.unionByName(aggregate(rows.where(is_hot)))
        if hot_keys
        else regular_result
    )


def _sample_hot_keys(
    rows: DataFrame, key: Column, work: Column, *extra_aggs: Column
) -> list[Row]:
    """Return up to `salt_bucket_count` keys whose sampled `work` exceeds a bucket's row share."""
    num_buckets = salt_bucket_count(rows.sparkSession)
    counts = (
        rows.sample(_SAMPLE_FRACTION, SAMPLE_SEED)
        .withColumn("key", key)
        .rollup("key")
        .agg(
            F.grouping("key").alias("is_total"),
            F.count("*").alias("sampled"),
            work.alias("work"),
            *extra_aggs,
        )
        .where(F.col("sampled") > _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("is_total"), F.desc("work"))
        .take(num_buckets + 1)
    )
    hot_key_stats = [
        row for row in counts[1:] if row.work > counts[0].sampled / num_buckets
    ]
    if hot_key_stats:
        logger.info(
            "splitting %d hot keys, the heaviest being %r",
            len(hot_key_stats),
            hot_key_stats[0].key,
        )
    return hot_key_stats
