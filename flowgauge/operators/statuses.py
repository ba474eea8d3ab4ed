"""Card status histories, reconstructed from events in event-time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import earliest_event_time, enters_status, has_fields
from flowgauge.functions.times import MINUTE, seconds_between
from flowgauge.functions.values import percentage, total
from flowgauge.model import CARD_CREATED, CARD_DONE, DOING, DONE, EVENT_ORDER, TODO
from flowgauge.operators.lookups import card_boards
from flowgauge.scale.percentiles import percentiles, rank_durations, total_minutes
from flowgauge.scale.sequences import KeyedSequences
from flowgauge.sources.files import materialize

ROUTE_SEPARATOR = " > "


def card_histories(
    events: DataFrame, *extra_columns: str, order: tuple[str, ...] = EVENT_ORDER
) -> KeyedSequences:
    """Return ordered events per card, excluding those with a null card id, timestamp or status."""
    status_events = events.where(has_fields("ts", "to_status")).select(
        "card_id", *order, *extra_columns
    )
    return KeyedSequences.of(status_events, "card_id", order)


def status_changes(events: DataFrame) -> KeyedSequences:
    """Return events that start a status period, with the card's preceding event as `previous`."""
    return card_histories(events).with_previous().where(is_status_change())


def status_periods(events: DataFrame) -> DataFrame:
    """Return each card's `status` periods from `valid_from` to `valid_to`; the last is open-ended.

    Only the last event per card and timestamp is used, so no period has zero length.
    """
    is_last_at_ts = ~F.col("ts").eqNullSafe(F.col("next.ts"))
    deduplicated = card_histories(events).with_next().where(is_last_at_ts)
    changes = deduplicated.with_previous().where(is_status_change()).with_next().rows()
    periods = changes.select("card_id", "to_status", "ts", "next.ts")
    return periods.toDF("card_id", "status", "valid_from", "valid_to")


def histories_until_first_done(events: DataFrame) -> KeyedSequences:
    """Return histories up to and including each card's first `done` event, with `previous`.

    `first_done` is that event's sort key. It is null for cards that never reach `done`, whose
    histories are kept in full.
    """
    sort_key = F.struct(*EVENT_ORDER)
    return (
        card_histories(events)
        .with_previous()
        .with_totals(first_done=F.min(F.when(enters_status(DONE), sort_key)))
        .where(~has_fields("first_done") | (sort_key <= F.col("first_done")))
    )


def is_status_change() -> Column:
    """Return whether an event is its card's first or differs in status from the previous one."""
    return ~F.col("to_status").eqNullSafe(F.col("previous.to_status"))


def time_in_status(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Count open and closed periods per board and status, with duration statistics for closed ones.

    Each status change starts a period and closes the previous one, so open = started - closed.
    """
    changes = (
        status_changes(events).with_previous("stay").join(card_boards(cards)).rows()
    )
    started_period = F.struct(
        F.col("to_status").alias("status"), F.lit(None).alias("seconds")
    )
    closed_period = F.struct(
        F.col("stay.to_status").alias("status"),
        seconds_between("stay.ts", "ts").alias("seconds"),
    )
    periods = changes.select(
        "board_id",
        F.inline(F.array(started_period, closed_period)),
        F.lit(1).alias("weight"),
    )
    started_count = total(F.when(~has_fields("seconds"), F.col("weight")))
    closed_count = total(F.when(has_fields("seconds"), F.col("weight")))
    return (
        rank_durations(periods.where(has_fields("status")), ["board_id", "status"])
        .groupBy("board_id", "status")
        .agg(
            closed_count.alias("closed_stays"),
            (started_count - closed_count).alias("open_stays"),
            total_minutes().alias("total_minutes"),
            *percentiles(50, 85),
        )
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Count status transitions and how often `from_status` contradicts the previous status.

    Events are deduplicated by timestamp, id and status, keeping the smallest `from_status`
    (nulls last).
    """
    flagged_events = events.withColumn("origin_missing", ~has_fields("from_status"))
    histories = card_histories(
        flagged_events, order=(*EVENT_ORDER, "origin_missing", "from_status")
    )
    previous_key = F.struct(
        *(F.col("previous")[name].alias(name) for name in EVENT_ORDER)
    )
    previous_status = F.col("previous.to_status")
    per_card = (
        histories.with_previous()
        .where(has_fields("previous") & (previous_key != F.struct(*EVENT_ORDER)))
        .aggregate(
            [previous_status.alias("previous_status"), "to_status"],
            F.count("*").alias("transitions"),
            F.count_if(~previous_status.eqNullSafe(F.col("from_status"))).alias(
                "contradicted"
            ),
            F.sum(seconds_between("previous.ts", "ts")).alias("seconds"),
        )
    )
    return per_card.groupBy("previous_status", "to_status").agg(
        F.sum("transitions").alias("transitions"),
        F.count("*").alias("distinct_cards"),
        F.sum("contradicted").alias("contradicted"),
        (F.sum("seconds") / (F.sum("transitions") * MINUTE)).alias("avg_minutes"),
    )


def flow_efficiency(events: DataFrame) -> DataFrame:
    """Break down each card's cycle time, from first creation to first completion, by status."""
    cycle_seconds = F.col("span")
    overlap_seconds = seconds_between(
        F.greatest("previous.ts", "created_at"), F.least("ts", "done_at")
    )

    def sum_seconds_in(status: str) -> Column:
        return total(
            F.when(
                (F.col("previous.to_status") == status) & (overlap_seconds > 0),
                overlap_seconds,
            )
        )

    per_card = (
        card_histories(events, "event_type")
        .with_previous()
        .with_totals(
            created_at=earliest_event_time(CARD_CREATED),
            done_at=earliest_event_time(CARD_DONE),
        )
        .aggregate(
            [],
            F.max(seconds_between("created_at", "done_at")).alias("span"),
            sum_seconds_in(TODO).alias("waiting"),
            sum_seconds_in(DOING).alias("working"),
        )
    )
    todo_seconds = F.col("waiting")
    doing_seconds = F.col("working")
    return per_card.where(cycle_seconds > 0).select(
        "card_id",
        (cycle_seconds / MINUTE).alias("cycle_minutes"),
        (todo_seconds / MINUTE).alias("todo_minutes"),
        (doing_seconds / MINUTE).alias("doing_minutes"),
        ((cycle_seconds - todo_seconds - doing_seconds) / MINUTE).alias(
            "other_minutes"
        ),
        percentage(doing_seconds, cycle_seconds).alias("efficiency_pct"),
    )


def path_variants(events: DataFrame) -> DataFrame:
    """Compute card count, share and mean duration per status path, up to the first `done`."""
    per_card = histories_until_first_done(events).concatenate(
        "route",
        F.when(is_status_change(), F.col("to_status")),
        ROUTE_SEPARATOR,
        seconds=seconds_between(F.coalesce("previous.ts", "ts"), "ts"),
        arrivals=enters_status(DONE).cast("int"),
    )
    variants = per_card.groupBy("route", (F.col("arrivals") > 0).alias("finished")).agg(
        F.count("*").alias("card_count"),
        (F.avg("seconds") / MINUTE).alias("avg_minutes"),
    )
    variants = materialize(variants, "routes")
    share = percentage(F.col("card_count"), variants.agg(F.sum("card_count")).scalar())
    return variants.select(
        "route", "finished", "card_count", share.alias("share_pct"), "avg_minutes"
    )


def rework_rates(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Count distinct cards per board that were sent back to `todo` or reopened after `done`."""
    from_status = F.col("from_status")
    return (
        events.groupBy("card_id")
        .agg(
            F.bool_or((from_status == DOING) & enters_status(TODO)).alias("sent_back"),
            F.bool_or((from_status == DONE) & ~enters_status(DONE)).alias("reopened"),
        )
        .join(card_boards(cards), "card_id")
        .groupBy("board_id")
        .agg(
            F.count("*").alias("active_cards"),
            F.count_if("sent_back").alias("sent_back"),
            F.count_if("reopened").alias("reopened"),
            F.count_if(F.col("sent_back") | F.col("reopened")).alias("reworked"),
        )
        .withColumn("rework_pct", percentage(F.col("reworked"), F.col("active_cards")))
    )
