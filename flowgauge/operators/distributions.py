"""Cycle time distributions: overall, over time, by work class and by WIP level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import enters_status, has_fields, is_type
from flowgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    epoch_day_to_date,
    to_period_index,
    period_start,
)
from flowgauge.functions.values import label, percentage
from flowgauge.model import CARD_CREATED, DOING, DONE
from flowgauge.operators.cycles import cycles_by_cohort, timed_cycles
from flowgauge.operators.lookups import card_boards, with_board
from flowgauge.operators.summaries import REPORTED_PERCENTILES
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.percentiles import (
    mean_minutes,
    count_durations,
    percentile_name,
    percentiles,
    rank_durations,
    trailing_percentiles,
    count_within_target,
)
from flowgauge.scale.running import so_far
from flowgauge.sources.files import materialize, staged


def histogram(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Count cycles per half-open duration bucket, with per-bucket and cumulative percentages."""
    bucket = F.floor(F.col("seconds") / (bucket_minutes * MINUTE)) * bucket_minutes
    total_cycles = F.sum("cycles").over(Window.partitionBy())
    cumulative_cycles = F.sum("cycles").over(so_far("from_minutes"))
    return (
        timed_cycles(events)
        .groupBy(bucket.alias("from_minutes"))
        .agg(count_durations().alias("cycles"))
        .withColumn("share_pct", percentage(F.col("cycles"), total_cycles))
        .withColumn("cumulative_pct", percentage(cumulative_cycles, total_cycles))
    )


def weekly_trend(events: DataFrame, target_minutes: float) -> DataFrame:
    """Compute cycle time statistics and target attainment by completion week."""
    cycles = timed_cycles(events, done_by=WEEK).withColumnRenamed("done_in", "week")
    attainment = percentage(count_within_target(target_minutes), count_durations())
    return (
        rank_durations(cycles, ["week"])
        .groupBy(period_start("week", WEEK).alias("week_start"))
        .agg(
            *_summary_aggregates(*REPORTED_PERCENTILES),
            attainment.alias("attainment_pct")
        )
    )


def cycle_stats_by_class(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute cycle time statistics by kind and priority, by each alone, and overall."""
    card_classes = cards.select(
        "card_id", label("kind").alias("kind"), label("priority").alias("priority")
    )
    cycles = timed_cycles(events, card_classes)
    for dimension in ("kind", "priority"):
        cycles = cycles.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    scope = (
        F.when(has_fields("kind", "priority"), "both")
        .when(has_fields("kind"), "kind")
        .when(has_fields("priority"), "priority")
        .otherwise("all")
    )
    return (
        rank_durations(cycles, ["kind", "priority"])
        .groupBy("kind", "priority")
        .agg(*_summary_aggregates(*REPORTED_PERCENTILES))
        .select(scope.alias("scope"), "*")
    )


def cycle_stats_by_wip(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute cycle time statistics by board and WIP at the start of a card's creation hour."""
    timestamped = events.where(has_fields("ts"))
    creations = timestamped.where(is_type(CARD_CREATED)).selectExpr(
        "card_id", "ts AS created_at"
    )
    board_creations = with_board(creations, cards).withColumn(
        "hour", to_period_index("created_at", HOUR)
    )
    with staged(board_creations, "creations") as staged_creations:
        cohorts = join_lookup(
            staged_creations, _opening_wip(events, cards), ["board_id", "hour"]
        )
        cohorts = cohorts.select("card_id", "created_at", F.col("wip").alias("cohort"))
        cohorts = materialize(cohorts, "loaded-creations")
    cycles = cycles_by_cohort(
        timestamped, cohorts, card_boards(cards)
    ).withColumnRenamed("cohort", "wip")
    return (
        rank_durations(cycles, ["board_id", "wip"])
        .groupBy("board_id", "wip")
        .agg(*_summary_aggregates(85))
    )


def rolling_percentiles(
    events: DataFrame, cards: DataFrame, days: int = 28
) -> DataFrame:
    """Compute percentiles over the trailing `days` days, per board and day with a completion."""
    cycles = timed_cycles(events, card_boards(cards), done_by=DAY)
    return (
        trailing_percentiles(
            cycles, "board_id", "done_in", (0, days - 1), REPORTED_PERCENTILES
        )
        .withColumn("done_in", epoch_day_to_date("done_in"))
        .withColumnsRenamed({"done_in": "flow_date", "known": "cycles"})
    )


def backtest_percentile_forecast(
    events: DataFrame,
    cards: DataFrame,
    percent: int = 85,
    weeks: int = 4,
    min_history: int = 10,
) -> DataFrame:
    """Count cycles per board and week that met the percentile of the preceding `weeks` weeks.

    Weeks with fewer than `min_history` cycles in that window have no forecast and are excluded.
    """
    cycles = timed_cycles(events, card_boards(cards), done_by=WEEK).select(
        "board_id", F.col("done_in").alias("week"), "seconds", "weight"
    )
    column_renames = {
        "known": "history_cycles",
        percentile_name(percent): "promised_minutes",
    }
    week_start = period_start("week", WEEK).alias("week_start")
    with staged(cycles, "cycles") as staged_cycles:
        forecasts = trailing_percentiles(
            staged_cycles, "board_id", "week", (1, weeks), [percent]
        )
        forecasts = forecasts.where(F.col("known") >= min_history).withColumnsRenamed(
            column_renames
        )
        return materialize(
            join_lookup(staged_cycles, forecasts, ["board_id", "week"])
            .groupBy("board_id", week_start, "history_cycles", "promised_minutes")
            .agg(
                count_durations().alias("cycles"),
                count_within_target(F.col("promised_minutes")).alias("kept"),
            )
            .withColumn("kept_pct", percentage(F.col("kept"), F.col("cycles"))),
            "backtest",
        )


def _opening_wip(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each board's `wip` at the start of every `hour` in which it had a card created."""
    relevant_events = events.where(
        has_fields("ts") & (enters_status(DOING, DONE) | is_type(CARD_CREATED))
    )
    return (
        with_board(
            relevant_events.select("card_id", "event_type", "to_status", "ts"), cards
        )
        .groupBy("board_id", to_period_index("ts", HOUR).alias("hour"))
        .agg(
            (F.count_if(enters_status(DOING)) - F.count_if(enters_status(DONE))).alias(
                "net"
            ),
            F.bool_or(is_type(CARD_CREATED)).alias("has_creation"),
        )
        .withColumn("wip", F.sum("net").over(so_far("hour", "board_id")) - F.col("net"))
        .where("has_creation")
        .select("board_id", "hour", "wip")
    )


def _summary_aggregates(*percents: int) -> list[Column]:
    count_and_mean = [
        count_durations().alias("cycles"),
        mean_minutes().alias("avg_minutes"),
    ]
    return [*count_and_mean, *percentiles(*percents)]
