"""Incrementally update stored metrics from topic records, without recomputing the history.

An event is new if its id is not in the history. Before a table is updated, new events are appended
to its write-ahead ledger, once per topic record and tagged with the target table version.
Input batches may therefore overlap or be replayed, and the next run completes an interrupted one.

Every run on a table must use the same history. If the history grows, start a new table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields, is_type
from flowgauge.model import (
    CARD_CREATED,
    CARD_DONE,
    CYCLE_SCHEMA,
    EVENT_ORDER,
    RECORD_ID,
    THROUGHPUT_SCHEMA,
)
from flowgauge.operators.cycles import cycle_times
from flowgauge.operators.statuses import status_periods
from flowgauge.operators.throughput import throughput
from flowgauge.scale.joins import anti_join, join_lookup
from flowgauge.sources.codec import decode_events, decode_matching
from flowgauge.sources.files import exists, staged
from flowgauge.sources.upsert import UpsertTable

_EVENT_COLUMNS = ("event_type", "card_id", "ts")


def throughput_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the hourly throughput table, with backfilled counts (`added`) and upsert `outcome`."""
    schema = f"{THROUGHPUT_SCHEMA}, added bigint, outcome string"
    return UpsertTable(spark, path, schema, ["window_start", "window_end"])


def backfill_throughput(history: DataFrame, records: DataFrame, path: str) -> None:
    """Upsert the hourly windows affected by new completions, regardless of lateness.

    The first run initializes `throughput_table` from the history.
    """
    table = throughput_table(history.sparkSession, path)
    if table.next_version() == 0:
        table.upsert(
            _compute_hourly_throughput(history, added=F.lit(0).cast("bigint")),
            version=0,
        )
    version = table.next_version()
    ledger = _update_ledger(
        _get_events_with_id(records, [CARD_DONE]), path, version, history
    )
    completed = F.sum("completed")
    added = F.sum("added")
    table.merge(
        _compute_hourly_throughput(
            ledger.where(F.col("version") == version), added=F.col("completed")
        ),
        version,
        completed=completed,
        added=added,
        outcome=_classify_upsert_outcome(completed, added),
    )


def cycle_snapshot(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of cycles per card. `refreshed` flags cards that have had a new event."""
    return UpsertTable(spark, path, f"{CYCLE_SCHEMA}, refreshed boolean", ["card_id"])


def refresh_cycle_snapshot(history: DataFrame, records: DataFrame, path: str) -> None:
    """Recompute and upsert cycles only for cards with a new creation or completion event.

    The first run initializes `cycle_snapshot` from the history.
    """
    table = cycle_snapshot(history.sparkSession, path)
    if table.next_version() == 0:
        table.upsert(
            cycle_times(history).withColumn("refreshed", F.lit(False)), version=0
        )
    version = table.next_version()
    ledger = _update_ledger(
        _get_events_with_id(records, [CARD_CREATED, CARD_DONE]), path, version, history
    )
    affected_cards = (
        ledger.where(F.col("version") == version).select("card_id").distinct()
    )
    cycle_events = history.where(is_type(CARD_CREATED, CARD_DONE)).select(
        *_EVENT_COLUMNS
    )
    cycle_events = join_lookup(
        cycle_events.unionByName(ledger.select(*_EVENT_COLUMNS)),
        affected_cards,
        "card_id",
        "left_semi",
    )
    with staged(cycle_events, "affected-events") as affected_events:
        table.upsert(
            cycle_times(affected_events).withColumn("refreshed", F.lit(True)), version
        )


def status_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of `status_periods` per card."""
    schema = "card_id string, status string, valid_from timestamp, valid_to timestamp"
    return UpsertTable(spark, path, schema, ["card_id"])


def update_status_periods(history: DataFrame, records: DataFrame, path: str) -> None:
    """Recompute and upsert status periods for the cards in `records`, regardless of lateness.

    The first run initializes `status_table` from the history. Events are included even if their
    id is already in the history, since an exact duplicate does not change any period.
    """
    table = status_table(history.sparkSession, path)
    columns = ("card_id", *EVENT_ORDER)
    if table.next_version() == 0:
        table.upsert(status_periods(history), version=0)
    version = table.next_version()
    incoming = decode_events(records, keep=RECORD_ID).where(
        has_fields("card_id", "ts", "to_status")
    )
    ledger = _update_ledger(incoming.select(*RECORD_ID, *columns), path, version)
    affected_cards = (
        ledger.where(F.col("version") == version).select("card_id").distinct()
    )
    events = history.select(*columns).union(ledger.select(*columns))
    with staged(
        join_lookup(events, affected_cards, "card_id", "left_semi"), "affected-events"
    ) as affected_events:
        table.upsert(status_periods(affected_events), version)


def _get_events_with_id(records: DataFrame, event_types: Sequence[str]) -> DataFrame:
    events = decode_matching(records, "event_type", event_types, keep=RECORD_ID)
    return events.where(has_fields("event_id")).select(
        "event_id", *RECORD_ID, *_EVENT_COLUMNS
    )


def _update_ledger(
    incoming: DataFrame,
    table_path: str,
    version: int,
    known_events: DataFrame | None = None,
) -> DataFrame:
    """Append unseen records, excluding ids in `known_events`, and return the full ledger."""
    spark = incoming.sparkSession
    path = f"{table_path}/ledger"
    entries = incoming.withColumn("version", F.lit(version).cast("bigint"))
    reader = spark.read.schema(entries.schema)
    if exists(spark, path):
        entries = entries.join(reader.parquet(path), list(RECORD_ID), "left_anti")
    with staged(entries, "delivered") as staged_entries:
        new_entries = (
            staged_entries
            if known_events is None
            else anti_join(staged_entries, known_events, "event_id")
        )
        new_entries.write.parquet(path, mode="append")
    return reader.parquet(path)


def _compute_hourly_throughput(events: DataFrame, added: Column) -> DataFrame:
    outcome = _classify_upsert_outcome(F.col("completed"), added)
    return throughput(events).withColumns({"added": added, "outcome": outcome})


def _classify_upsert_outcome(completed: Column, added: Column) -> Column:
    return (
        F.when(added == 0, "kept")
        .when(added == completed, "inserted")
        .otherwise("updated")
    )
