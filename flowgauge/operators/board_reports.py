"""Compute flow report metrics for all boards at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import enters_status, has_fields, is_type
from flowgauge.functions.values import percentage
from flowgauge.model import CARD_DONE, DOING, DONE
from flowgauge.operators.cycles import weighted_cycles, longest_cycles
from flowgauge.operators.lookups import card_boards, with_board_settings
from flowgauge.operators.summaries import (
    REPORTED_SLOWEST,
    cycle_statistics,
    slowest_first,
)
from flowgauge.scale.percentiles import (
    count_durations,
    rank_durations,
    count_within_target,
)


def board_flow_reports(
    events: DataFrame, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Return metrics for each board in `boards`, even if idle, using its own cycle-time target."""
    statistics = cycle_statistics()
    cycles = weighted_cycles(
        events, with_board_settings(card_boards(cards), boards, "sla_minutes")
    )
    cycle_metrics = (
        rank_durations(cycles, ["board_id", "sla_minutes"])
        .groupBy("board_id")
        .agg(
            count_durations().alias("cards"),
            *(value.alias(name) for name, value in statistics.items()),
            count_within_target(F.col("sla_minutes")).alias("within_target"),
        )
    )
    event_metrics = (
        events.where(
            has_fields("ts") & (is_type(CARD_DONE) | enters_status(DOING, DONE))
        )
        .groupBy("card_id")
        .agg(
            F.count_if(is_type(CARD_DONE)).alias("completed"),
            (F.count_if(enters_status(DOING)) - F.count_if(enters_status(DONE))).alias(
                "net"
            ),
        )
        .join(card_boards(cards), "card_id")
        .groupBy("board_id")
        .agg(
            F.sum("completed").alias("total_completed"),
            F.sum("net").alias("current_wip"),
        )
    )
    attainment = percentage(F.col("within_target"), F.col("cards"))
    return (
        boards.join(cycle_metrics, "board_id", "left")
        .join(event_metrics, "board_id", "left")
        .fillna(0, ["cards", "total_completed", "current_wip"])
        .select(
            "board_id",
            "cards",
            *statistics,
            "total_completed",
            "current_wip",
            F.when(has_fields("sla_minutes"), attainment).alias("attainment_pct"),
        )
    )


def board_slowest_cards(
    events: DataFrame, cards: DataFrame, n: int = REPORTED_SLOWEST
) -> DataFrame:
    """Return each board's `n` longest cycles with their card titles.

    Spark applies the limit within each task before the shuffle, so a large board costs no more
    than a small one. Titles can be long, so they are joined only after the top-N filter.
    """
    rank = F.row_number().over(Window.partitionBy("board_id").orderBy(*slowest_first()))
    return (
        longest_cycles(events.where(has_fields("ts")), n)
        .join(card_boards(cards), "card_id")
        .withColumn("place", rank)
        .where(F.col("place") <= n)
        .join(cards.select("card_id", "title"), "card_id")
        .select("board_id", "place", "card_id", "title", "cycle_minutes")
    )
