"""Tests that skew-handling utilities match reference results and split hot keys across tasks."""

import math
import random
from collections import Counter
from itertools import accumulate as running_totals
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowgauge.operators.cycles import cycle_times
from flowgauge.operators.throughput import run_chart
from flowgauge.scale import hot_keys
from flowgauge.scale.hot_keys import (
    HotJoinKeys,
    find_hot_keys,
    find_hot_join_keys,
    reduce_by_key,
)
from flowgauge.scale.joins import (
    anti_join,
    join_lookup,
    join_many_to_many,
    bloom_prefilter,
    salted_join,
)
from flowgauge.scale.percentiles import (
    duration_band,
    percentiles,
    rank_durations,
    trailing_percentiles,
)
from flowgauge.scale.running import with_running_aggregates
from flowgauge.scale.sequences import KeyedSequences
from tests.build import at, done, make_df, history
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("spark")

HOT_KEY_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame split equally between the key "hot", null keys and uniform keys."""
    keys = (
        ["hot"] * HOT_KEY_ROW_COUNT
        + [None] * HOT_KEY_ROW_COUNT
        + [f"k{n % 2000}" for n in range(HOT_KEY_ROW_COUNT)]
    )
    random.Random(1).shuffle(keys)
    return make_df([(key, i) for i, key in enumerate(keys)], "key string, n bigint")


@pytest.fixture(scope="module")
def lookup(spark):
    return make_df([("hot", 1), ("k5", 2), ("unused", 3)], "key string, label int")


@pytest.fixture
def unmerged_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def compute_nearest_rank_percentile(seconds, percent):
    return sorted(seconds)[math.ceil(len(seconds) * percent / 100) - 1] / 60


@pytest.mark.usefixtures("nothing_is_small")
class TestHugeTables:
    def test_detects_hot_keys(self, skewed):
        assert set(find_hot_keys(skewed, F.col("key"))) == {"hot", None}

    def test_detects_hot_join_key_with_few_rows_but_high_fanout(self, spark):
        row_id = F.col("id")
        key = F.when(row_id < 3000, -1).when(row_id < 6000, -2).otherwise(row_id)
        is_left = (row_id < 3000) & (row_id % 4 > 0)
        assert find_hot_keys(spark.range(500_000), key) == {}
        assert find_hot_join_keys(spark.range(500_000), key, is_left) == (
            [-1],
            [],
            [-1],
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_join_matches_standard_join(self, skewed, lookup, how):
        expected_df = skewed.join(lookup, "key", how)
        assert rows(join_lookup(skewed, lookup, "key", how)) == rows(expected_df)

    @pytest.mark.usefixtures("unmerged_tasks")
    def test_lookup_join_distributes_hot_key_across_partitions(self, skewed, lookup):
        partition_sizes = Counter(
            rows(join_lookup(skewed, lookup, "key").select(F.spark_partition_id()))
        )
        assert max(partition_sizes.values()) < HOT_KEY_ROW_COUNT / 2

    @pytest.mark.usefixtures("unmerged_tasks")
    def test_salting_is_independent_of_row_order_on_retry(self, skewed, lookup):
        def get_partition_assignments(order):
            # Passing through Python keeps the optimizer from dropping the sort.
            sorted_df = skewed.sortWithinPartitions(order).mapInArrow(
                lambda x: x, skewed.schema
            )
            joined_df = salted_join(sorted_df, lookup, "key", ["hot"])
            return rows(joined_df.select("n", F.spark_partition_id()))

        assert get_partition_assignments(F.asc("n")) == get_partition_assignments(
            F.desc("n")
        )

    def test_chained_aggregates_preserve_all_keys(self, skewed):
        def count_remainders(df):
            return df.groupBy("key", F.col("n") % 7).count().groupBy("key").count()

        assert rows(reduce_by_key(skewed, "key", count_remainders)) == rows(
            count_remainders(skewed)
        )

    @pytest.mark.parametrize("count", [5_000, 30_000])
    def test_chained_aggregates_scale_partitions_with_row_count(
        self, spark, monkeypatch, count
    ):
        monkeypatch.setattr(hot_keys, "_CHAINED_ROWS_PER_TASK", 1000, raising=False)
        reduced_df = reduce_by_key(
            spark.range(count), "id", lambda df: df.groupBy("id").count()
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in reduced_df.select(F.spark_partition_id()).collect()
        )
        assert partition_sizes.total() == count and max(partition_sizes.values()) < 1200

    def test_splits_hot_key_sequence_into_balanced_slices(self, skewed):
        sliced_df = KeyedSequences.of(skewed, "key", ["n"]).sliced
        slice_sizes = Counter(rows(sliced_df, "_slice"))
        assert slice_sizes.total() == HOT_KEY_ROW_COUNT
        assert max(slice_sizes.values()) < HOT_KEY_ROW_COUNT / 10

    def test_sliced_operations_match_window_functions(self, skewed):
        n = F.col("n")
        key_window = Window.partitionBy("key").orderBy("n")
        predicate = ~n.between(4000, 9000)
        sparse_value = F.when(n % 1000 == 0, n)
        sequences = (
            KeyedSequences.of(skewed, "key", ["n"])
            .where(predicate)
            .with_previous()
            .with_running_sum("sum", n % 5)
            .with_running_max("max", sparse_value)
            .with_totals(count=F.count("*"))
        )
        expected_df = skewed.where(F.col("key").isNotNull() & predicate).select(
            "*",
            F.lag(F.struct(n)).over(key_window).alias("previous"),
            F.sum(n % 5).over(key_window).alias("sum"),
            F.max(sparse_value).over(key_window).alias("max"),
            F.count("*").over(Window.partitionBy("key")).alias("count"),
        )
        assert rows(sequences.rows()) == rows(expected_df)

    def test_concatenates_all_hot_key_values_in_order(self, skewed):
        text_col = F.col("n").cast("string")
        concatenated_df = KeyedSequences.of(skewed, "key", ["n"]).concatenate(
            "text", text_col, ","
        )
        expected = ",".join(str(n) for key, n in rows(skewed) if key == "hot")
        assert dict(rows(concatenated_df))["hot"] == expected


def test_detects_hot_keys_in_small_table(skewed):
    assert set(find_hot_keys(skewed, F.col("key"))) == {"hot", None}


def test_many_to_many_join_splits_hot_keys_on_either_side():
    left_df = make_df(
        [("a", 1), *[("a", 2)] * 9001, ("b", 3), ("b", 3), ("c", 4)],
        "key string, x int",
    )
    right_df = make_df(
        [*[("a", 5)] * 3, ("a", 6), ("b", 7), ("b", None), ("c", 9)],
        "key string, y int",
    )
    joined_df = join_many_to_many(
        left_df, right_df, "key", HotJoinKeys(["a"], ["b"], [])
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize(("creations", "instants"), [(4000, 8000), (3, 1)])
def test_default_settings_balance_hot_key_cycles_across_partitions(
    spark, creations, instants
):
    events_df = spark.range(0, 8000, numPartitions=1).select(
        F.lit("A").alias("card_id"),
        F.when(F.col("id") < creations, "card_created")
        .otherwise("card_done")
        .alias("event_type"),
        F.timestamp_seconds(F.col("id") % instants).alias("ts"),
    )
    partition_sizes = [
        count
        for _, count in rows(
            cycle_times(events_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == creations * (8000 - creations)
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 4


def test_outlier_date_does_not_skew_run_chart_partitions():
    chart_df = run_chart(
        history(done("A", "09:00"), done("B", at("09:00", day=36_500)))
    )
    partition_sizes = [
        count for _, count in rows(chart_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 36_500 * 24 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row_id
        for row_id, in rows(bloom_prefilter(spark.range(9000), spark.range(900), "id"))
    }
    assert candidate_ids >= set(range(900)) and len(candidate_ids) < 1300


def test_anti_join_treats_null_keys_as_unmatched(skewed):
    left_df = make_df(
        [(1, "hot"), (2, None), (3, "new"), (3, "new")], "n int, key string"
    )
    assert rows(anti_join(left_df, skewed, "key")) == [
        (2, None),
        (3, "new"),
        (3, "new"),
    ]


def test_running_sums_continue_across_blocks():
    values = random.Random(2).choices(range(-9, 10), k=200)
    series_df = make_df(enumerate(values), "position int, value int")
    block = F.floor(F.col("position") / 7)
    result_df = with_running_aggregates(
        series_df,
        {"so_far": "value"},
        overall={"all": "value"},
        order=["position"],
        block=block,
    )
    expected = [
        (n, running_sum, sum(values))
        for n, running_sum in enumerate(running_totals(values))
    ]
    assert rows(result_df, "position", "so_far", "all") == expected


def test_duration_bands_are_monotonic_and_at_most_six_hours_wide(spark):
    seconds_df = spark.range(-3_000_000, 3_000_000).toDF("seconds")
    bands = rows(
        seconds_df.groupBy(duration_band()).agg(F.min("seconds"), F.max("seconds"))
    )
    assert all(band[2] + 1 == next_band[1] for band, next_band in zip(bands, bands[1:]))
    assert (
        max(max_seconds - min_seconds + 1 for _, min_seconds, max_seconds in bands)
        <= 6 * 3600
    )


@pytest.fixture(scope="module")
def durations():
    """Return seeded random (board, day, seconds, weight) tuples."""
    rng = random.Random(3)
    return [
        (board, day, round(rng.lognormvariate(7, 3)) - 50, rng.choice([1, 1, 40]))
        for board in (1, 2)
        for day in rng.choices([0, 1, 2, 4, 5, 6, 7, 15], k=300)
    ]


def make_durations_df(durations):
    return make_df(durations, "board bigint, day bigint, seconds bigint, weight bigint")


def expand_weighted_durations(durations, board, days):
    weighted_durations = (
        row[2:] for row in durations if row[0] == board and row[1] in days
    )
    return [seconds for seconds, weight in weighted_durations for _ in range(weight)]


def test_weighted_percentiles_are_exact(durations):
    percents = (1, 50, 85, 100)
    ranked_df = rank_durations(
        make_durations_df([*durations, (1, 0, None, 500)]), ["board"]
    )
    assert rows(ranked_df.groupBy("board").agg(*percentiles(*percents))) == [
        (
            board,
            *(
                compute_nearest_rank_percentile(
                    expand_weighted_durations(durations, board, range(99)), p
                )
                for p in percents
            ),
        )
        for board in (1, 2)
    ]


@pytest.mark.parametrize(("nearest", "farthest"), [(0, 2), (1, 4)])
def test_trailing_percentiles_are_exact(durations, nearest, farthest):
    lags = nearest, farthest
    result_df = trailing_percentiles(
        make_durations_df(durations), "board", "day", lags, [50, 95]
    )
    assert rows(result_df) == [
        (
            board,
            day,
            len(seconds),
            compute_nearest_rank_percentile(seconds, 50),
            compute_nearest_rank_percentile(seconds, 95),
        )
        for board, day in sorted({row[:2] for row in durations})
        if (
            seconds := expand_weighted_durations(
                durations, board, range(day - farthest, day - nearest + 1)
            )
        )
    ]
