"""Throughput by team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import (
    DAY,
    WEEK,
    epoch_day_to_date,
    to_period_index,
    period_start,
)
from flowgauge.functions.values import total
from flowgauge.operators.lookups import card_boards, with_board
from flowgauge.operators.throughput import completions
from flowgauge.sources.files import materialize


def team_daily_throughput(
    events: DataFrame, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Count completions per `team_id` and UTC epoch `day`, omitting days without any."""
    completion_days = completions(events).select(
        "card_id", to_period_index("ts", DAY).alias("day")
    )
    return (
        with_board(completion_days, cards)
        .groupBy("board_id", "day")
        .count()
        .join(boards.where(has_fields("team_id")), "board_id")
        .groupBy("team_id", "day")
        .agg(F.sum("count").alias("completed"))
    )


def weekly_rollup(events: DataFrame, cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Roll up weekly completions per board, per team and overall, with week-over-week change.

    Each card belongs to one board, so distinct card counts are additive across rollup levels.
    """
    weekly_board_counts = (
        completions(events)
        .groupBy("card_id", to_period_index("ts", WEEK).alias("week"))
        .count()
        .join(card_boards(cards), "card_id")
        .groupBy("board_id", "week")
        .agg(F.sum("count").alias("completed"), F.count("*").alias("distinct_cards"))
        .join(boards, "board_id")
    )
    levels = ["week", "team_id", "board_id"]
    scope = (
        F.when(F.grouping("team_id") == 1, "all")
        .when(F.grouping("board_id") == 1, "team")
        .otherwise("board")
    )
    rolled_up = weekly_board_counts.groupingSets(
        [levels, levels[:2], levels[:1]], *levels
    ).agg(
        scope.alias("scope"),
        F.sum("completed").alias("completed"),
        F.sum("distinct_cards").alias("distinct_cards"),
    )
    partition_keys = ["scope", "team_id", "board_id"]
    previous_week_window = (
        Window.partitionBy(*partition_keys).orderBy("week").rangeBetween(-1, -1)
    )
    previous_completed = F.coalesce(
        F.sum("completed").over(previous_week_window), F.lit(0)
    )
    return rolled_up.select(
        period_start("week", WEEK).alias("week_start"),
        *partition_keys,
        "completed",
        "distinct_cards",
        (F.col("completed") - previous_completed).alias("weekly_change"),
    )


def throughput_alerts(
    events: DataFrame,
    cards: DataFrame,
    boards: DataFrame,
    weeks: int = 4,
    factor: float = 2.0,
    min_baseline: float = 3.0,
) -> DataFrame:
    """Flag days when a team's throughput is above `baseline * factor` or below `baseline / factor`.

    The baseline is the mean for the same weekday over the preceding `weeks` weeks. Days without a
    full baseline window are skipped, as is the last day, which may be incomplete.
    """
    daily = materialize(team_daily_throughput(events, cards, boards), "team-days")
    first_eligible_day = daily.agg(F.min("day") + 7 * weeks).scalar()
    last_eligible_day = daily.agg(F.max("day") - 1).scalar()
    completed = F.col("completed")
    baseline = F.col("baseline")
    is_current_day = F.col("days_later") == 0
    alert = F.when(completed * factor < baseline, "drop").when(
        completed > baseline * factor, "spike"
    )
    return (
        daily.withColumn(
            "days_later", F.explode(F.lit(list(range(0, 7 * weeks + 1, 7))))
        )
        .groupBy("team_id", (F.col("day") + F.col("days_later")).alias("day"))
        .agg(
            total(F.when(is_current_day, completed)).alias("completed"),
            (total(F.when(~is_current_day, completed)) / weeks).alias("baseline"),
        )
        .withColumn("alert", alert)
        .where(F.col("day").between(first_eligible_day, last_eligible_day))
        .where((baseline >= min_baseline) & has_fields("alert"))
        .select(
            "team_id",
            epoch_day_to_date("day").alias("flow_date"),
            completed,
            baseline,
            "alert",
        )
    )
