"""Mergeable daily sketches for approximate percentiles and distinct counts over longer periods."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import DAY, epoch_day_to_date, to_period_index
from flowgauge.operators.cycles import timed_cycles
from flowgauge.operators.lookups import card_boards, with_board_settings
from flowgauge.operators.summaries import REPORTED_PERCENTILES
from flowgauge.scale.percentiles import count_durations, percentiles, rank_durations

CYCLE_SKETCH_SCHEMA = (
    "team_id bigint, flow_date date, cycles bigint, buckets map<int, bigint>"
)

# Each bucket is 2% wider than the previous one, so its midpoint is within 1% of any value in it.
_LOG_GROWTH = math.log(1.02)
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def daily_cycle_sketches(
    events: DataFrame, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Count cycles in DDSketch-style logarithmic buckets per team and completion day.

    Positive and negative durations of up to a century fit in 2,300 buckets, regardless of volume.
    """
    card_teams = with_board_settings(card_boards(cards), boards, "team_id").where(
        has_fields("team_id")
    )
    return (
        timed_cycles(events, card_teams, done_by=DAY)
        .groupBy(
            "team_id",
            epoch_day_to_date("done_in").alias("flow_date"),
            _bucket_index().alias("bucket"),
        )
        .agg(count_durations().alias("cycles"))
        .groupBy("team_id", "flow_date")
        .agg(
            F.sum("cycles").alias("cycles"),
            F.map_from_entries(F.collect_list(F.struct("bucket", "cycles"))).alias(
                "buckets"
            ),
        )
    )


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate monthly percentiles per team and overall, within 1% of the exact values."""
    bucket_counts = sketches.select(
        F.explode(F.array("team_id", F.lit(None))).alias("team_id"),
        F.trunc("flow_date", "month").alias("month_start"),
        "buckets",
    ).select("team_id", "month_start", F.explode("buckets").alias("bucket", "weight"))
    return (
        rank_durations(
            bucket_counts.withColumn("seconds", _bucket_midpoint()),
            ["team_id", "month_start"],
        )
        .groupBy("team_id", "month_start")
        .agg(count_durations().alias("cycles"), *percentiles(*REPORTED_PERCENTILES))
        .select(
            F.when(has_fields("team_id"), "team").otherwise("all").alias("scope"), "*"
        )
    )


def estimate_active_cards(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct cards over each trailing window in `window_days`, per day with an event.

    The events are scanned once to build one HyperLogLog sketch per day.
    """
    day_offset = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("sketch")))
        ).alias(f"cards_{days}d")
        for days in window_days
    )
    return (
        events.where(has_fields("card_id", "ts"))
        .groupBy(to_period_index("ts", DAY).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64("card_id"), _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .withColumn("day", F.col("day") + day_offset)
        .groupBy(epoch_day_to_date("day").alias("flow_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("events"))).alias("event_count"),
            *estimates,
        )
        .where(has_fields("event_count"))
    )


def _bucket_index() -> Column:
    """Return the logarithmic bucket index, with the sign of the duration; zero maps to bucket 0."""
    seconds = F.col("seconds")
    abs_index = F.floor(F.log(F.abs(seconds)) / _LOG_GROWTH) + 1
    return F.when(seconds == 0, 0).otherwise(F.signum(seconds) * abs_index).cast("int")


def _bucket_midpoint() -> Column:
    bucket = F.col("bucket")
    return F.signum(bucket) * F.exp((F.abs(bucket) - 0.5) * _LOG_GROWTH)
