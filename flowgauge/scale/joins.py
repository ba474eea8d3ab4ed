"""Skew-aware equi-joins that distribute the rows of a hot key across many tasks."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.scale.hot_keys import (
    HotJoinKeys,
    find_hot_keys,
    null_safe_isin,
    salt_bucket_count,
)
from flowgauge.scale.sizes import fits_broadcast, shuffle_partitions

JoinKey = str | list[str]

_SALT_COLUMN = "_lane"
_REPLICATION_BATCH_SIZE = 4096
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 2**20


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join facts to a table with one row per key; `how` is inner, left, left_semi or left_anti.

    A lookup that is known to be small is broadcast. Otherwise hot key detection scans the facts
    an extra time, so they should come from a table rather than an expensive computation.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(
        facts, lookup, key, find_hot_keys(facts, _combine_key_columns(key)), how
    )


def anti_join(df: DataFrame, existing: DataFrame, key: JoinKey) -> DataFrame:
    """Return the rows of `df` whose key is null or absent from `existing`.

    `existing` may be much larger and contain duplicate keys. If the keys of `df` can be broadcast,
    so can their matches, and `existing` is scanned without being shuffled.
    """
    input_keys = df.select(key).distinct()
    existing_keys = existing.select(key)
    if not fits_broadcast(input_keys):
        return join_lookup(df, existing_keys.distinct(), key, "left_anti").select(
            df.columns
        )
    matched_keys = existing_keys.join(
        F.broadcast(input_keys), key, "left_semi"
    ).distinct()
    return df.join(F.broadcast(matched_keys), key, "left_anti").select(df.columns)


def bloom_prefilter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in a stored table, plus some false positives, without shuffling `df`.

    Use this before a highly selective join. The keys are broadcast as a Bloom filter capped at
    about a million words, whose false positive rate rises as it fills up.
    """
    num_words = min(table.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: JoinKey,
    hot_keys: Collection,
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting facts with `hot_keys` and replicating their lookup rows per bucket."""
    if not hot_keys:
        return facts.join(lookup, key, how)
    num_buckets = F.when(
        null_safe_isin(_combine_key_columns(key), hot_keys),
        salt_bucket_count(facts.sparkSession),
    ).otherwise(1)
    # Hashing the partition id spreads out exact duplicates. Unlike a random salt, it does not
    # depend on row order, so a retried task assigns every row to the same bucket.
    salted_facts = facts.withColumn(
        _SALT_COLUMN,
        F.pmod(F.hash(*facts.columns, F.spark_partition_id()), num_buckets),
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(
        replicated_lookup,
        [*([key] if isinstance(key, str) else key), _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: HotJoinKeys,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Inner join `left` and `right`, handling hot keys separately with `replicated_join`.

    An optional `lookup` with one row per key adds its columns and drops keys it does not contain.
    """
    joined = left.where(~null_safe_isin(F.col(key), hot_keys.keys()))
    joined = joined.join(right.where(~null_safe_isin(F.col(key), hot_keys.keys())), key)
    if lookup is not None:
        joined = joined.join(lookup, key)
    for keys, larger, smaller in (hot_keys.mostly_left, left, right), (
        hot_keys.mostly_right,
        right,
        left,
    ):
        if keys:
            is_hot = null_safe_isin(F.col(key), keys)
            hot_joined = replicated_join(
                larger.where(is_hot), smaller.where(is_hot), key
            )
            if lookup is not None:
                hot_joined = hot_joined.join(F.broadcast(lookup.where(is_hot)), key)
            joined = joined.unionByName(hot_joined)
    return joined


def replicated_join(larger: DataFrame, smaller: DataFrame, key: str) -> DataFrame:
    """Inner join the rows of a few keys, distributing each key's output evenly across tasks.

    The larger side is salted across a fixed number of partitions, which Spark does not coalesce
    however small they are, and the smaller side is replicated to each. Exact duplicates are
    collapsed into a count, distributed round-robin, and expanded into rows only after the join.
    """
    num_partitions = shuffle_partitions(larger.sparkSession)
    count = F.col("_count")
    salt_offset = F.col("_turn")
    salted = (
        larger.groupBy(*larger.columns)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_turn",
            F.explode(F.sequence(F.lit(0), F.least(count, F.lit(num_partitions)) - 1)),
        )
        .withColumn(
            _SALT_COLUMN,
            F.pmod(F.hash(*larger.columns) + salt_offset, F.lit(num_partitions)).cast(
                "int"
            ),
        )
        .withColumn("_count", F.ceil((count - salt_offset) / num_partitions))
        .repartitionById(num_partitions, _SALT_COLUMN)
    )
    replicated = (
        smaller.groupBy(*smaller.columns)
        .agg(F.count("*").alias("_times"))
        .withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        .repartitionById(num_partitions, _SALT_COLUMN)
    )
    num_copies = count * F.col("_times")
    batch_start = F.col("_first")
    copy_indices = F.sequence(
        batch_start, F.least(batch_start + _REPLICATION_BATCH_SIZE - 1, num_copies)
    )
    return (
        salted.join(replicated.hint("merge"), [key, _SALT_COLUMN])
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(_REPLICATION_BATCH_SIZE))),
        )
        .withColumn("_copy", F.explode(copy_indices))
        .drop(_SALT_COLUMN, "_count", "_turn", "_times", "_first", "_copy")
    )


def _combine_key_columns(key: JoinKey) -> Column:
    """Combine a join key into one column. Collisions only cause keys to be salted together."""
    return F.col(key) if isinstance(key, str) else F.concat_ws("/", *key)
