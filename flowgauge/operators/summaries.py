"""Summaries of the stored metrics, and the report that combines them.

`cycles` is the output of `cycle_times`; only `card_id` and `cycle_minutes` are required.
The statistics also accept the output of `weighted_cycles` and are computed in whole seconds.
Targets are compared against the unrounded minutes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.times import MINUTE
from flowgauge.functions.values import percentage, total
from flowgauge.scale.percentiles import (
    mean_minutes,
    count_durations,
    percentile_minutes,
    percentile_name,
    rank_durations,
)

REPORTED_PERCENTILES = (50, 85, 95)
REPORTED_SLOWEST = 5


def cycle_time_summary(cycles: DataFrame) -> DataFrame:
    """Return one row with the cycle count and the mean, percentiles and maximum to one decimal.

    Cycles with a null duration are counted in `cards` but excluded from the other statistics.
    """
    return rank_durations(_to_weighted_durations(cycles)).agg(*_summary_aggregates())


def cycle_statistics() -> dict[str, Column]:
    """Return unrounded aggregate expressions for ranked durations, keyed by column name."""
    return {
        "avg_minutes": mean_minutes(),
        **{percentile_name(p): percentile_minutes(p) for p in REPORTED_PERCENTILES},
        "max_minutes": F.max("seconds") / MINUTE,
    }


def sla_attainment(cycles: DataFrame, targets: Sequence[float]) -> DataFrame:
    """Compute the percentage of cycles at or under each target (in minutes) in a single pass.

    A cycle with a null duration misses every target. Attainment is 0 for empty input.
    """
    target_aggregates = [
        F.struct(
            F.lit(float(target)).alias("target_minutes"),
            count_durations().alias("cards"),
            total(F.when(F.col("cycle_minutes") <= target, F.col("weight"))).alias(
                "within_target"
            ),
        )
        for target in targets
    ]
    attainment = percentage(F.col("within_target"), F.col("cards"))
    return (
        _to_weighted_durations(cycles)
        .agg(F.array(*target_aggregates).alias("results"))
        .select(F.inline("results"))
        .withColumn("attainment_pct", F.round(attainment, 1))
    )


def top_slowest(cycles: DataFrame, n: int = REPORTED_SLOWEST) -> DataFrame:
    """Return the `n` longest cycles, slowest first. A card can appear once per cycle."""
    return cycles.select("card_id", "cycle_minutes").orderBy(*slowest_first()).limit(n)


def slowest_first() -> list[Column]:
    """Return the shared sort order for cycles: duration descending, nulls last, then card id."""
    return [F.desc_nulls_last("cycle_minutes"), F.asc("card_id")]


def throughput_total(throughput: DataFrame) -> DataFrame:
    """Return one row with `total_completed` across all windows, or 0 for empty input."""
    return throughput.agg(total("completed").alias("total_completed"))


def latest_wip(wip: DataFrame) -> DataFrame:
    """Return one row with `current_wip` from the latest window, or 0 for empty input."""
    return wip.agg(
        F.coalesce(F.max_by("wip", "window_start"), F.lit(0)).alias("current_wip")
    )


def flow_report(
    cycles: DataFrame,
    throughput: DataFrame,
    wip: DataFrame,
    target_minutes: float | None = None,
) -> DataFrame:
    """Combine all summaries into one row, computed by a single query.

    `target_minutes` and `attainment_pct` are present only if a target is given.
    """
    minutes = F.col("cycle_minutes")
    sort_key = F.struct(
        minutes.isNull(), -minutes, F.struct("card_id", minutes).alias("cycle")
    )
    slowest = top_slowest(cycles).agg(F.sort_array(F.collect_list(sort_key))["cycle"])
    metrics = [
        *_summary_aggregates(),
        throughput_total(throughput).scalar().alias("total_completed"),
        latest_wip(wip).scalar().alias("current_wip"),
        slowest.scalar().alias("slowest_cards"),
    ]
    if target_minutes is not None:
        attainment = (
            sla_attainment(cycles, [target_minutes]).select("attainment_pct").scalar()
        )
        metrics.append(F.lit(float(target_minutes)).alias("target_minutes"))
        metrics.append(attainment.alias("attainment_pct"))
    return rank_durations(_to_weighted_durations(cycles)).agg(*metrics)


def _summary_aggregates() -> list[Column]:
    rounded = (
        F.round(value, 1).alias(name) for name, value in cycle_statistics().items()
    )
    return [count_durations().alias("cards"), *rounded]


def _to_weighted_durations(cycles: DataFrame) -> DataFrame:
    if "cycle_minutes" not in cycles.columns:
        return cycles.withColumn("cycle_minutes", F.col("seconds") / MINUTE)
    seconds = F.rint(F.col("cycle_minutes") * MINUTE).cast("bigint")
    return cycles.withColumns({"seconds": seconds, "weight": F.lit(1).cast("bigint")})
