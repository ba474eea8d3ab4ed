"""Work in progress (WIP) computed as a running sum of entry and exit events.

These time series count events, not cards, so a missing or duplicate event permanently offsets WIP,
which can go negative. See `flowgauge.operators.occupancy` for per-card tracking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import enters_status, has_fields, is_type
from flowgauge.functions.times import DAY, to_period_index, utc_date
from flowgauge.functions.values import folded, indicator
from flowgauge.functions.zones import to_local_time
from flowgauge.model import CARD_CREATED, CARD_DONE, DEFAULT_WINDOW, DOING, DONE
from flowgauge.operators.lookups import card_boards, with_board, with_board_settings
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.running import with_running_aggregates, so_far


def wip_timeline(events: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Return `doing` and `done` transition counts and ending WIP per window, ordered by time.

    Windows with neither transition are omitted.
    """
    return with_wip_level(wip_moves(events, window)).orderBy("window_start")


def wip_moves(
    events: DataFrame, window: str = DEFAULT_WINDOW, keys: Sequence[str] = ()
) -> DataFrame:
    """Count `entered` and `completed` per `keys` and `window_start` in a single pass."""
    return (
        events.where(enters_status(DOING, DONE))
        .groupBy(*keys, F.window("ts", window)["start"].alias("window_start"))
        .agg(
            F.count_if(enters_status(DOING)).alias("entered"),
            F.count_if(enters_status(DONE)).alias("completed"),
        )
    )


def with_net(move_counts: DataFrame) -> DataFrame:
    """Add `net`, the change in WIP per window, to the output of `wip_moves`."""
    return move_counts.withColumn("net", F.col("entered") - F.col("completed"))


def with_wip_level(move_counts: DataFrame) -> DataFrame:
    """Add `net` and its running sum `wip` to `wip_moves` output. Days are summed in parallel."""
    day = to_period_index("window_start", DAY)
    return with_running_aggregates(
        with_net(move_counts), {"wip": "net"}, order=["window_start"], block=day
    )


def board_wip_timeline(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the hourly WIP timeline for each board."""
    wip_events = events.where(enters_status(DOING, DONE) & has_fields("ts")).select(
        "card_id", "to_status", "ts"
    )
    move_counts = with_net(
        wip_moves(with_board(wip_events, cards), "1 hour", ["board_id"])
    )
    return move_counts.withColumn(
        "wip", F.sum("net").over(so_far("window_start", "board_id"))
    )


def workflow_wip(events: DataFrame, wip_statuses: Sequence[str]) -> DataFrame:
    """Compute daily WIP across `wip_statuses`, counting any transition out of the set as an exit.

    Status matching ignores case and leading or trailing spaces.
    """
    statuses = [status.strip().lower() for status in wip_statuses]
    was_wip = indicator(folded("from_status").isin(statuses))
    is_wip = indicator(folded("to_status").isin(statuses))
    delta = F.col("step")
    return (
        events.where(has_fields("ts", "to_status"))
        .select(utc_date("ts").alias("flow_date"), (is_wip - was_wip).alias("step"))
        .groupBy("flow_date")
        .agg(
            F.count_if(delta > 0).alias("entered"),
            F.count_if(delta < 0).alias("exited"),
        )
        .where(F.col("entered") + F.col("exited") > 0)
        .withColumn(
            "wip", F.sum(F.col("entered") - F.col("exited")).over(so_far("flow_date"))
        )
    )


def board_daily_flow(
    events: DataFrame, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Count creations, completions and the running backlog per board and board-local date."""
    lifecycle_events = events.where(is_type(CARD_CREATED, CARD_DONE) & has_fields("ts"))
    card_zones = with_board_settings(card_boards(cards), boards, "time_zone")
    backlog_delta = F.col("created") - F.col("completed")
    return (
        join_lookup(
            lifecycle_events.select("card_id", "event_type", "ts"),
            card_zones,
            "card_id",
        )
        .groupBy(
            "board_id", utc_date(to_local_time("ts", "time_zone")).alias("local_date")
        )
        .agg(
            F.count_if(is_type(CARD_CREATED)).alias("created"),
            F.count_if(is_type(CARD_DONE)).alias("completed"),
        )
        .withColumn(
            "backlog", F.sum(backlog_delta).over(so_far("local_date", "board_id"))
        )
    )
