"""Exact statistics of weighted durations, for groups of any size.

The input has a nullable duration in `seconds` and its frequency in `weight`. Prepare the rows
with `rank_durations`, then compute statistics with the aggregate expressions below:

    rank_durations(cycles, ["board_id"]).groupBy("board_id").agg(*percentiles(50, 85))

Percentiles use the nearest-rank method: percentile p is the smallest value with at least p% of
the values at or below it. It is always an observed value, never an interpolated one.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import HOUR, MINUTE
from flowgauge.functions.values import total
from flowgauge.scale.running import with_running_aggregates

_BANDS_PER_DOUBLING = 4
_MAX_BAND_SECONDS = 6 * HOUR


def rank_durations(durations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct duration, with its cumulative weight in the group.

    `at_or_below` is the cumulative weight of non-null durations and `known` is their total weight.
    Equal durations are aggregated before the first shuffle and each band is ranked separately, so
    no task holds a whole group.
    """
    histogram = _build_histogram(durations, keys).withColumn(
        "known_weight", _non_null_weight()
    )
    return with_running_aggregates(
        histogram,
        {"at_or_below": "known_weight"},
        overall={"known": "known_weight"},
        keys=keys,
        order=["seconds"],
        block=duration_band(),
    ).drop("known_weight")


def trailing_percentiles(
    durations: DataFrame,
    key: str,
    period: str,
    lags: tuple[int, int],
    percents: Sequence[int],
) -> DataFrame:
    """Compute percentiles over a trailing window for each key and period that has durations.

    `lags` is the inclusive minimum and maximum lag in periods: (0, 27) covers a day and the 27
    before it. `known` is the window's total weight; empty windows produce no row.

    Replicating each duration to every window that covers it would multiply the shuffle size.
    Instead, band totals identify the bands containing the percentiles, and only those are ranked.
    """
    min_lag, max_lag = lags
    histogram = _build_histogram(
        durations.where(has_fields(key, period, "seconds")), [key, period]
    )
    histogram = histogram.withColumn("band", duration_band())
    bands = _find_percentile_bands(percents, histogram, key, period, lags)

    # Bucket periods by window length so the range join only compares nearby periods.
    def time_bucket(period_index: Column) -> Column:
        return F.floor(period_index / (max_lag - min_lag + 1))

    time_buckets = F.sequence(
        time_bucket(F.col(period) + min_lag), time_bucket(F.col(period) + max_lag)
    )
    join_keys = [key, "band", "stretch"]
    band_window = Window.partitionBy(*join_keys, "target").orderBy("seconds")
    return (
        histogram.withColumn("stretch", F.explode(time_buckets))
        .join(bands.withColumn("stretch", time_bucket(F.col("target"))), join_keys)
        .where((F.col("target") - F.col(period)).between(min_lag, max_lag))
        .withColumn(
            "at_or_below", F.col("below_band") + F.sum("weight").over(band_window)
        )
        .groupBy(key, F.col("target").alias(period), "known")
        .agg(*percentiles(*percents))
    )


def count_durations() -> Column:
    """Return an aggregate that counts durations, including nulls."""
    return total("weight")


def count_within_target(target_minutes: float | Column) -> Column:
    """Return an aggregate that counts non-null durations at or below the target."""
    return total(F.when(F.col("seconds") / MINUTE <= target_minutes, F.col("weight")))


def total_minutes() -> Column:
    """Return an aggregate that sums non-null durations, in minutes."""
    return total(_weighted_seconds()) / MINUTE


def mean_minutes() -> Column:
    """Return an aggregate that averages non-null durations, in minutes."""
    return F.sum(_weighted_seconds()) / (F.sum(_non_null_weight()) * MINUTE)


def percentiles(*percents: int) -> list[Column]:
    """Return aggregates over ranked rows, aliased as `median_minutes`, `p85_minutes` and so on."""
    return [
        percentile_minutes(percent).alias(percentile_name(percent))
        for percent in percents
    ]


def percentile_minutes(percent: int) -> Column:
    """Return an aggregate over ranked rows for one percentile of the non-null durations."""
    return (
        F.min(
            F.when(_reaches_percentile(F.col("at_or_below"), percent), F.col("seconds"))
        )
        / MINUTE
    )


def percentile_name(percent: int) -> str:
    """Return the output column name for a percentile."""
    return "median_minutes" if percent == 50 else f"p{percent}_minutes"


def duration_band() -> Column:
    """Assign each duration to a band. Bands widen with duration because most durations are short.

    No band is wider than six hours, so each holds at most 21,600 distinct whole-second values.
    """
    abs_seconds = F.abs("seconds")
    band = F.floor(
        F.log2(abs_seconds + 1) * _BANDS_PER_DOUBLING + abs_seconds / _MAX_BAND_SECONDS
    )
    return F.coalesce(F.when(F.col("seconds") < 0, -band).otherwise(band), F.lit(0))


def _find_percentile_bands(
    percents: Sequence[int],
    histogram: DataFrame,
    key: str,
    period: str,
    lags: tuple[int, int],
) -> DataFrame:
    """Find the bands containing the trailing percentiles for each key and `target` period."""
    forward_window = Window.partitionBy(key).orderBy(period).rangeBetween(*lags)
    target_window = Window.partitionBy(key, "target")
    weight_below = F.col("below_band")
    cumulative_weight = F.col("below_band") + F.col("weight")
    band_conditions = (
        _reaches_percentile(cumulative_weight, percent)
        & ~_reaches_percentile(weight_below, percent)
        for percent in percents
    )
    return (
        histogram.groupBy(key, period, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("targets", F.collect_set(period).over(forward_window))
        .select(key, F.explode("targets").alias("target"), "band", "weight")
        .groupBy(key, "target", "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "below_band",
            F.sum("weight").over(target_window.orderBy("band")) - F.col("weight"),
        )
        .withColumn("known", F.sum("weight").over(target_window))
        .where(functools.reduce(operator.or_, band_conditions))
        .drop("weight")
    )


def _build_histogram(durations: DataFrame, keys: Sequence[str]) -> DataFrame:
    return durations.groupBy(*keys, "seconds").agg(F.sum("weight").alias("weight"))


def _reaches_percentile(cumulative_weight: Column, percent: int) -> Column:
    return cumulative_weight * 100 >= F.col("known") * percent


def _non_null_weight() -> Column:
    return F.when(F.col("seconds").isNotNull(), F.col("weight"))


def _weighted_seconds() -> Column:
    return F.col("seconds").cast("double") * F.col("weight")
