"""Topic health metrics for the streaming jobs: late data, clock skew and partition skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import (
    HOUR,
    MINUTE,
    to_period_index,
    seconds_between,
    utc_date,
)
from flowgauge.functions.values import percentage, total
from flowgauge.model import CARD_DONE, DEFAULT_LATENESS_MINUTES
from flowgauge.operators.lookups import with_board
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.percentiles import count_durations, percentiles, rank_durations
from flowgauge.scale.running import so_far
from flowgauge.sources.codec import decode_events, decode_matching
from flowgauge.sources.files import materialize, staged


def lateness_profile(records: DataFrame, watermark_delays: Sequence[int]) -> DataFrame:
    """Count the completions an hourly streaming count would drop, per watermark delay in minutes.

    An hourly window closes when the topic first receives a completion with an event time at or
    after the window end plus the delay. Later arrivals for that window are dropped. Joining to a
    small lookup table of close times avoids sorting the records by arrival time.
    """
    arrivals = (
        decode_matching(records, "event_type", [CARD_DONE], keep=["appended_at"])
        .where(has_fields("ts"))
        .select("appended_at", to_period_index("ts", MINUTE).alias("minute"))
    )
    with staged(arrivals, "arrivals") as staged_arrivals:
        return materialize(
            _count_late_completions(staged_arrivals, watermark_delays), "lateness"
        )


def delivery_delays(
    records: DataFrame,
    cards: DataFrame,
    lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
) -> DataFrame:
    """Summarize the delay in minutes from event time to topic arrival time, per board.

    `late` counts events delayed by more than `lateness_minutes`, which may be dropped. `ahead`
    counts events timestamped more than `lateness_minutes` after their arrival, which indicates
    clock skew. These advance the watermark and make other boards' events late.
    """
    events = decode_events(records, keep=["appended_at"]).where(
        has_fields("card_id", "ts")
    )
    delays = events.select(
        "card_id", seconds_between("ts", "appended_at").alias("seconds")
    )
    minutes = F.col("seconds") / MINUTE
    weight = F.col("weight")
    with staged(delays, "delays") as staged_delays:
        board_delays = with_board(staged_delays, cards).withColumn("weight", F.lit(1))
        by_board = rank_durations(board_delays, ["board_id"]).groupBy("board_id")
        delay_stats = by_board.agg(
            count_durations().alias("event_count"),
            total(F.when(minutes > lateness_minutes, weight)).alias("late"),
            total(F.when(minutes < -lateness_minutes, weight)).alias("ahead"),
            *percentiles(50, 95),
        )
        return materialize(delay_stats, "board-delays")


def partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's volume, hottest key and share of records per arrival date."""
    count = F.col("record_count")
    day_window = Window.partitionBy("flow_date")
    key_rank = F.when(
        has_fields("msg_key"), F.struct((-count).alias("rank"), count, "msg_key")
    )
    return (
        records.groupBy(
            utc_date("appended_at").alias("flow_date"), "partition_no", "msg_key"
        )
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.octet_length("msg_value")).alias("bytes"),
        )
        .groupBy("flow_date", "partition_no")
        .agg(
            F.sum(count).alias("record_count"),
            total("bytes").alias("payload_bytes"),
            F.min(key_rank)["msg_key"].alias("busiest_key"),
            F.min(key_rank)["record_count"].alias("busiest_key_records"),
        )
        .withColumn("share_pct", percentage(count, F.sum(count).over(day_window)))
    )


def _count_late_completions(
    arrivals: DataFrame, watermark_delays: Sequence[int]
) -> DataFrame:
    close_times = _compute_window_close_times(arrivals, watermark_delays)
    late_counts = (
        F.count_if(F.col("appended_at") > F.col("closed_at")[index])
        for index in range(len(watermark_delays))
    )
    results = (
        F.struct(
            F.lit(delay).alias("allowance_minutes"),
            total("completions").alias("completions"),
            total(F.col("lost")[index]).alias("lost"),
            F.count_if(F.col("lost")[index] > 0).alias("hours_affected"),
        )
        for index, delay in enumerate(watermark_delays)
    )
    return (
        join_lookup(
            arrivals.withColumn("hour", _hour_of(F.col("minute"))), close_times, "hour"
        )
        .groupBy("hour")
        .agg(F.count("*").alias("completions"), F.array(*late_counts).alias("lost"))
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("lost_pct", percentage(F.col("lost"), F.col("completions")))
    )


def _compute_window_close_times(
    arrivals: DataFrame, watermark_delays: Sequence[int]
) -> DataFrame:
    """Return each hour's `closed_at` per watermark delay, or null if the window is still open."""
    minute = F.col("minute")

    def build_marker(hour: Column, delay: int | None) -> Column:
        return F.struct(hour.alias("hour"), F.lit(delay).alias("allowance"))

    def get_close_time(delay: int) -> Column:
        direct_close_time = F.min(
            F.when(F.col("allowance") == delay, F.col("first_arrival"))
        )
        return F.min(direct_close_time).over(so_far(F.desc("hour")))

    # For each delay, a minute's first completion closes one hourly window and all earlier ones.
    closed_hours = (
        build_marker(_hour_of(minute - delay) - 1, delay) for delay in watermark_delays
    )
    return materialize(
        arrivals.groupBy(minute)
        .agg(F.min("appended_at").alias("first_arrival"))
        .select(
            "first_arrival",
            F.inline(F.array(build_marker(_hour_of(minute), None), *closed_hours)),
        )
        .groupBy("hour")
        .agg(F.array(*map(get_close_time, watermark_delays)).alias("closed_at")),
        "closing-times",
    )


def _hour_of(minute: Column) -> Column:
    return F.floor(minute * MINUTE / HOUR)
