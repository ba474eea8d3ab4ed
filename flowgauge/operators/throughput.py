"""Throughput: completion events over time. Duplicate deliveries are counted separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields, is_type
from flowgauge.functions.times import HOUR, to_period_index, period_start
from flowgauge.functions.values import indicator
from flowgauge.model import CARD_DONE, DEFAULT_WINDOW
from flowgauge.scale.running import so_far
from flowgauge.scale.sizes import spread_by

_HOURS_PER_DAY = 24
_HOURS_PER_CHUNK = 4096


def completions(events: DataFrame) -> DataFrame:
    """Return completion events with a non-null timestamp."""
    return events.where(is_type(CARD_DONE) & has_fields("ts"))


def throughput(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Count completions per epoch-aligned, half-open window, for batch or streaming input.

    Windows without a completion are omitted.
    """
    windowed = completions(events).groupBy(F.window("ts", window))
    return flatten_window(windowed.agg(F.count("*").alias("completed")))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end`, preserving column order."""
    columns = ["window.*" if name == "window" else name for name in df.columns]
    return df.select(columns).withColumnsRenamed(
        {"start": "window_start", "end": "window_end"}
    )


def run_chart(events: DataFrame) -> DataFrame:
    """Compute gap-filled hourly throughput with a 24-hour moving average and running total.

    Totals are computed only for hours with completions. Gaps are then filled in chunks distributed
    across tasks, because a single outlier timestamp can create a gap of centuries.
    """
    hour_window = Window.orderBy("busy_hour")
    hour = F.col("hour")
    gap_end = F.col("until")
    chunk_start = F.col("stretch")
    trailing_24h_window = hour_window.rangeBetween(1 - _HOURS_PER_DAY, 0)
    chunks = (
        completions(events)
        .groupBy(to_period_index("ts", HOUR).alias("busy_hour"))
        .count()
        .withColumns(
            {
                "until": F.coalesce(
                    F.lead("busy_hour").over(hour_window) - 1, "busy_hour"
                ),
                "first_hour": F.first("busy_hour").over(hour_window),
                "total_completed": F.sum("count").over(so_far("busy_hour")),
                "recent": F.collect_list(F.struct("busy_hour", "count")).over(
                    trailing_24h_window
                ),
            }
        )
        .withColumn(
            "stretch",
            F.explode(F.sequence("busy_hour", gap_end, F.lit(_HOURS_PER_CHUNK))),
        )
    )

    def add_if_in_window(acc: Column, bucket: Column) -> Column:
        return acc + bucket["count"] * indicator(
            bucket["busy_hour"] > hour - _HOURS_PER_DAY
        )

    chunk_hours = F.sequence(
        chunk_start, F.least(chunk_start + _HOURS_PER_CHUNK - 1, gap_end)
    )
    completed_24h = F.aggregate("recent", F.lit(0).cast("bigint"), add_if_in_window)
    hours_in_window = F.least(hour - F.col("first_hour") + 1, F.lit(_HOURS_PER_DAY))
    gap_filled = spread_by(chunks, "stretch").withColumn("hour", F.explode(chunk_hours))
    return gap_filled.select(
        period_start("hour", HOUR).alias("window_start"),
        (F.col("count") * indicator(hour == F.col("busy_hour"))).alias("completed"),
        (completed_24h / hours_in_window).alias("avg_24h"),
        "total_completed",
    )
