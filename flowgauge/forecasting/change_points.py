"""Change point detection for sustained level shifts in a team's daily throughput."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.shipping import pickle_module_by_value
from flowgauge.functions.times import epoch_day_to_date
from flowgauge.operators.teams import team_daily_throughput
from flowgauge.scale.sizes import spread_by
from flowgauge.sources.files import materialize

pickle_module_by_value(__name__)

_LEVEL_SHIFTS_TYPE = (
    "array<struct<position int, before double, after double, days int>>"
)
# The series starts on the first day that reaches this fraction of its weekday's median completions.
_RAMP_UP_FRACTION = 0.1
# A shift must reduce the deviance by this factor times the log of the number of days.
_PENALTY = 3.5


def throughput_change_points(
    events: DataFrame,
    cards: DataFrame,
    boards: DataFrame,
    min_days: int = 14,
    min_ratio: float = 1.25,
) -> DataFrame:
    """Return one row per team and change point, with the daily throughput before and after it.

    A level must last `min_days` days and differ from the previous one by a factor of `min_ratio`.
    `is_latest` marks the change point after which a team's history is comparable with today. Weekly
    seasonality and single-day outliers are adjusted for in both the change points and the levels.
    """

    @F.pandas_udf(_LEVEL_SHIFTS_TYPE)
    def detect_shifts(series: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(
            [
                detect_level_shifts(*team_data, min_days)
                for team_data in zip(series, weights)
            ]
        )

    daily_throughput = materialize(
        team_daily_throughput(events, cards, boards), "team-days"
    )
    calendar = F.col("calendar")
    counts = F.transform(
        calendar["day"], lambda day: F.coalesce(F.col("by_day")[day], F.lit(0))
    )
    before, after = F.col("before"), F.col("after")
    latest_position = F.max("position").over(Window.partitionBy("team_id"))
    return (
        spread_by(daily_throughput, "team_id")
        .groupBy("team_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "completed"))).alias(
                "by_day"
            )
        )
        .withColumn("calendar", _collect_observed_days(daily_throughput).scalar())
        .select(
            "team_id", calendar, F.inline(detect_shifts(counts, calendar["weight"]))
        )
        .where(F.greatest(before, after) >= min_ratio * F.least(before, after))
        .withColumn("day", calendar["day"][F.col("position")])
        .select(
            "team_id",
            epoch_day_to_date("day").alias("change_date"),
            F.when(after > before, "up").otherwise("down").alias("direction"),
            before.alias("before_per_day"),
            after.alias("after_per_day"),
            F.col("days").alias("days_held"),
            (F.col("position") == latest_position).alias("is_latest"),
        )
    )


def detect_level_shifts(
    counts: np.ndarray, weights: np.ndarray, min_days: int
) -> list[dict]:
    """Find the shifts between constant-rate segments of daily counts, given seasonal `weights`.

    Uses optimal partitioning under a Poisson likelihood, with the penalty scaled up for
    overdispersed series.
    """
    if len(counts) < 2 * min_days:
        return []
    rolling_rates = pd.Series(counts / weights).rolling(
        min_days + 1, center=True, min_periods=1
    )
    baseline = rolling_rates.median().to_numpy() * weights
    stddev = np.sqrt(baseline + 1)
    clipped = np.clip(counts, baseline - 4 * stddev, baseline + 4 * stddev)
    dispersion = max(1.0, np.mean(((clipped - baseline) / stddev) ** 2))
    penalty = _PENALTY * dispersion * np.log(len(counts))

    starts = _find_optimal_segment_starts(clipped, weights, min_days, penalty)
    levels = np.add.reduceat(clipped, starts) / np.add.reduceat(weights, starts)
    lengths = np.diff([*starts, len(counts)])
    return [
        {"position": start, "before": before, "after": after, "days": int(days)}
        for start, before, after, days in zip(
            starts[1:], levels, levels[1:], lengths[1:]
        )
    ]


def _find_optimal_segment_starts(
    counts: np.ndarray, weights: np.ndarray, min_days: int, penalty: float
) -> list[int]:
    count_sums = np.cumsum([0, *counts])
    weight_sums = np.cumsum([0, *weights])
    best_costs = np.array([0.0] + [np.inf] * len(counts))
    starts = {0: []}
    for end in range(min_days, len(counts) + 1):
        candidates = slice(0, end - min_days + 1)
        segment_counts = count_sums[end] - count_sums[candidates]
        rates = np.maximum(segment_counts, 1e-12) / (
            weight_sums[end] - weight_sums[candidates]
        )
        candidate_costs = (
            best_costs[candidates] - 2 * segment_counts * np.log(rates) + penalty
        )
        start = int(candidate_costs.argmin())
        best_costs[end], starts[end] = candidate_costs[start], [*starts[start], start]
    return starts[len(counts)]


def _collect_observed_days(daily_throughput: DataFrame) -> DataFrame:
    """Collect the fully observed days into one array, with weekday weights normalised to mean 1.

    Drops the last day, which may be incomplete, and the ramp-up days, which may hold only stray
    events from before the log began. Days with no completions for any team are also excluded, as
    they carry no information about individual teams.
    """
    day = F.col("day")
    weekday_median = F.col("usual")
    global_window = Window.partitionBy()
    first_day = F.min(
        F.when(F.col("completed") >= _RAMP_UP_FRACTION * weekday_median, day)
    ).over(global_window)
    return (
        daily_throughput.groupBy("day")
        .agg(F.sum("completed").alias("completed"))
        .withColumn(
            "usual",
            F.median("completed").over(Window.partitionBy(F.pmod(day, F.lit(7)))),
        )
        .withColumn(
            "observed", (day >= first_day) & (day < F.max(day).over(global_window))
        )
        .where("observed")
        .withColumn(
            "weight", weekday_median / F.avg(weekday_median).over(global_window)
        )
        .agg(F.sort_array(F.collect_list(F.struct("day", "weight"))))
    )
