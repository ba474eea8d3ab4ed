"""Actual card counts per status, based on each card's latest event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import enters_status, has_fields
from flowgauge.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    to_period_index,
    period_start,
)
from flowgauge.functions.values import indicator, total
from flowgauge.model import DOING, DONE
from flowgauge.operators.lookups import card_boards, with_board_settings
from flowgauge.operators.statuses import status_changes
from flowgauge.scale.running import so_far
from flowgauge.scale.sequences import KeyedSequences
from flowgauge.sources.files import materialize


def cumulative_flow(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Count cards per board and status at the end of each day on which any card had an event.

    Counts are running sums of status changes, forward-filled over days without a change. This
    avoids generating one row per card per day.
    """
    inflow = F.struct(F.col("to_status").alias("status"), F.lit(1).alias("step"))
    outflow = F.struct(
        F.col("previous.to_status").alias("status"), F.lit(-1).alias("step")
    )
    day = to_period_index("ts", DAY).alias("day")
    group_keys = ("board_id", "status")
    status_counts = (
        status_changes(events)
        .join(card_boards(cards))
        .rows()
        .select("board_id", day, F.inline(F.array(inflow, outflow)))
        .where(has_fields("status"))
        .groupBy(*group_keys, "day")
        .agg(F.sum("step").alias("net"))
        .withColumn("card_count", F.sum("net").over(so_far("day", *group_keys)))
        .withColumn(
            "next_change",
            F.lead("day").over(Window.partitionBy(*group_keys).orderBy("day")),
        )
        .where(F.col("card_count") > 0)
    )
    active_days = (
        events.where(has_fields("card_id", "ts", "to_status")).select(day).distinct()
    )
    calendar = active_days.agg(F.sort_array(F.collect_list("day"))).scalar()
    start_pos = F.array_position(calendar, F.col("day"))
    stop_pos = F.coalesce(
        F.array_position(calendar, F.col("next_change")), F.size(calendar) + 1
    )
    return (
        status_counts.withColumn(
            "days_held", F.slice(calendar, start_pos, stop_pos - start_pos)
        )
        .withColumn("day", F.explode("days_held"))
        .select(
            "board_id",
            epoch_day_to_date("day").alias("flow_date"),
            "status",
            "card_count",
        )
    )


def wip_drift(events: DataFrame) -> DataFrame:
    """Compute hourly drift between WIP derived from event counts and actual cards in `doing`."""
    hour = to_period_index("ts", HOUR).alias("hour")
    event_delta = indicator(enters_status(DOING)) - indicator(enters_status(DONE))
    counted_deltas = events.where(has_fields("ts", "to_status")).select(
        hour, event_delta.alias("counted")
    )
    actual_deltas = (
        status_changes(events).rows().select(hour, _wip_delta().alias("actual"))
    )
    return (
        counted_deltas.unionByName(actual_deltas, allowMissingColumns=True)
        .groupBy("hour")
        .agg(total("counted").alias("counted"), total("actual").alias("actual"))
        .select(
            period_start("hour", HOUR).alias("window_start"),
            F.sum("counted").over(so_far("hour")).alias("running_wip"),
            F.sum("actual").over(so_far("hour")).alias("actual_wip"),
        )
        .withColumn("drift", F.col("running_wip") - F.col("actual_wip"))
    )


def wip_limit_breaches(
    events: DataFrame, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Return each period in which a board's cards in `doing` exceeded its limit, with peak WIP.

    Changes with the same timestamp are applied together. `ended_at` is null for ongoing breaches.
    """
    limit = F.col("wip_limit")
    wip = F.col("level")
    delta = F.col("step")
    ts = F.col("ts")
    card_limits = with_board_settings(card_boards(cards), boards, "wip_limit").where(
        limit >= 0
    )
    wip_deltas = (
        status_changes(events)
        .where(_wip_delta() != 0)
        .join(card_limits)
        .rows()
        .groupBy("board_id", "wip_limit", "ts")
        .agg(F.sum(_wip_delta()).alias("step"))
        .where(delta != 0)
    )
    is_over_limit = wip > limit
    was_over_limit = wip - delta > limit
    return (
        KeyedSequences.of(materialize(wip_deltas, "wip-steps"), "board_id", ["ts"])
        .with_running_sum("level", delta)
        .where(is_over_limit | was_over_limit)
        .with_running_max("started_at", F.when(~was_over_limit, ts))
        .aggregate(
            ["started_at"],
            F.max(F.when(~is_over_limit, ts)).alias("ended_at"),
            F.max(limit).alias("wip_limit"),
            F.max(wip).alias("peak_wip"),
        )
    )


def _wip_delta() -> Column:
    """Return +1 if a status change enters `doing`, -1 if it leaves `doing`, and 0 otherwise."""
    return indicator(enters_status(DOING)) - indicator(
        F.col("previous.to_status") == DOING
    )
