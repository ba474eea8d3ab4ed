"""Compute cycle times, measured from a card's creation to its completion.

The event log can contain several creations and completions for one card. Every creation is paired
with every completion regardless of event order, so a cycle time can be negative.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.functions.events import earliest_event_time, has_fields, is_type
from flowgauge.functions.times import (
    MINUTE,
    minutes_between,
    to_period_index,
    seconds_between,
    truncate_to_seconds,
)
from flowgauge.functions.zones import working_seconds
from flowgauge.model import CARD_CREATED, CARD_DONE
from flowgauge.operators.lookups import card_boards, with_board_settings
from flowgauge.scale.differences import LONGEST_BLOCK, count_differences
from flowgauge.scale.hot_keys import HotJoinKeys, find_hot_join_keys, null_safe_isin
from flowgauge.scale.joins import join_many_to_many


def cycle_times(events: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """Return one row per cycle: `card_id`, `created_at`, `done_at` and `cycle_minutes`.

    `cycle_minutes` is null if either timestamp is null. If given, `cards` is inner-joined, which
    adds its columns and drops unmatched cards.
    """
    pairs = join_many_to_many(
        *_split_creations_and_completions(events),
        "card_id",
        _find_hot_cards(events),
        cards
    )
    return pairs.withColumn("cycle_minutes", minutes_between("created_at", "done_at"))


def longest_cycles(events: DataFrame, n: int) -> DataFrame:
    """Return the `cycle_times` rows that are candidates for each card's `n` longest cycles.

    Candidates pair a card's `n` earliest creations with its `n` latest completions. Each task
    selects them before the shuffle, so a hot card costs no more to rank than any other.
    """

    def take_top_n(df: DataFrame, order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("card_id").orderBy(order))
        return df.withColumn("place", rank).where(F.col("place") <= n).drop("place")

    created, done = _split_creations_and_completions(events)
    return (
        take_top_n(created, F.asc_nulls_last("created_at"))
        .join(take_top_n(done, F.desc_nulls_last("done_at")).hint("merge"), "card_id")
        .withColumn("cycle_minutes", minutes_between("created_at", "done_at"))
    )


def weighted_cycles(
    events: DataFrame, cards: DataFrame | None = None, done_by: int = LONGEST_BLOCK
) -> DataFrame:
    """Return all cycles for aggregation: duration in `seconds` and cycle count in `weight`.

    `done_in` is the index of the `done_by`-second period that contains the completion. For a card
    with many creations and many completions, cycles are counted without materializing each pair,
    because there can be trillions of them.
    """
    created = _split_creations_and_completions(events)[0].withColumn(
        "cohort", F.lit(0).cast("bigint")
    )
    return cycles_by_cohort(events, created, cards, done_by).drop("cohort")


def cycles_by_cohort(
    events: DataFrame,
    created: DataFrame,
    cards: DataFrame | None = None,
    done_by: int = LONGEST_BLOCK,
) -> DataFrame:
    """Return `weighted_cycles` with the cohort that `created` assigns to each creation event.

    `created` has the columns `card_id`, `created_at` and `cohort`.
    """
    hot_keys = _find_hot_cards(events)
    done = _split_creations_and_completions(events)[1]
    is_two_sided_hot = null_safe_isin(F.col("card_id"), hot_keys.two_sided)
    one_sided_keys = HotJoinKeys(
        *(
            [card for card in side if card not in hot_keys.two_sided]
            for side in hot_keys
        )
    )
    join_sides = created.where(~is_two_sided_hot), done.where(~is_two_sided_hot)
    cycle_columns = {
        "done_in": to_period_index("done_at", done_by),
        "seconds": seconds_between("created_at", "done_at"),
        "weight": F.lit(1).cast("bigint"),
    }
    pairs = join_many_to_many(*join_sides, "card_id", one_sided_keys, cards)
    individual_cycles = pairs.withColumns(cycle_columns).drop("created_at", "done_at")
    if not hot_keys.two_sided:
        return individual_cycles
    column_mapping = {"card_id": "key", "created_at": "ts", "done_at": "ts"}
    join_sides = (
        side.where(is_two_sided_hot).withColumnsRenamed(column_mapping)
        for side in (created, done)
    )
    aggregated_cycles = count_differences(*join_sides, LONGEST_BLOCK, done_by).drop(
        "start_block"
    )
    aggregated_cycles = aggregated_cycles.toDF("card_id", "cohort", *cycle_columns)
    if cards is not None:
        aggregated_cycles = aggregated_cycles.join(
            F.broadcast(cards.where(is_two_sided_hot)), "card_id"
        )
    return individual_cycles.unionByName(aggregated_cycles)


def timed_cycles(
    events: DataFrame, cards: DataFrame | None = None, done_by: int = LONGEST_BLOCK
) -> DataFrame:
    """Return `weighted_cycles`, excluding cycles with a null creation or completion timestamp."""
    return weighted_cycles(events.where(has_fields("ts")), cards, done_by)


def lifecycles(events: DataFrame) -> DataFrame:
    """Return one row per card with its earliest `created_at` and `done_at`, truncated to seconds.

    Either can be null. Duplicate events and reopenings do not affect the result.
    """
    return (
        events.where(is_type(CARD_CREATED, CARD_DONE) & has_fields("card_id", "ts"))
        .groupBy("card_id")
        .agg(
            truncate_to_seconds(earliest_event_time(CARD_CREATED)).alias("created_at"),
            truncate_to_seconds(earliest_event_time(CARD_DONE)).alias("done_at"),
        )
    )


def valid_lifecycles(events: DataFrame) -> DataFrame:
    """Return the `lifecycles` that have a creation time and were not completed before it."""
    return lifecycles(events).where(
        F.coalesce("done_at", "created_at") >= F.col("created_at")
    )


def working_hours_cycle_times(
    events: DataFrame,
    cards: DataFrame,
    boards: DataFrame,
    start_hour: int = 9,
    end_hour: int = 17,
) -> DataFrame:
    """Return each timestamped cycle with the minutes spent in its board's local working hours."""
    card_time_zones = with_board_settings(card_boards(cards), boards, "time_zone")
    working_duration = working_seconds(
        "created_at", "done_at", "time_zone", start_hour, end_hour
    )
    return cycle_times(events.where(has_fields("ts")), card_time_zones).select(
        "card_id",
        "board_id",
        "created_at",
        "done_at",
        "cycle_minutes",
        (working_duration / MINUTE).alias("working_minutes"),
    )


def _split_creations_and_completions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into card creations (`created_at`) and completions (`done_at`)."""

    def select_event_times(event_type: str, output_col: str) -> DataFrame:
        matching = events.where(is_type(event_type) & has_fields("card_id"))
        return matching.select("card_id", F.col("ts").alias(output_col))

    return select_event_times(CARD_CREATED, "created_at"), select_event_times(
        CARD_DONE, "done_at"
    )


def _find_hot_cards(events: DataFrame) -> HotJoinKeys:
    """Find cards with too many cycles for one task. Creations are the left side of the join."""
    cycle_events = events.where(is_type(CARD_CREATED, CARD_DONE))
    return find_hot_join_keys(
        cycle_events, F.col("card_id"), is_left=is_type(CARD_CREATED)
    )
