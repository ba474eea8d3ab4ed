"""Purge deleted cards from an event history and its stored metrics.

Purged tables go to a staging directory that is renamed once all are written. The source tables are
never modified, so an interrupted purge can be retried without subtracting counts twice.
They still contain the deleted cards: erasure is complete only once their owner removes them.
"""

import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.times import utc_date
from flowgauge.functions.values import total
from flowgauge.jobs import snapshots
from flowgauge.model import EVENT_SCHEMA
from flowgauge.operators.throughput import throughput
from flowgauge.operators.wip import wip_moves, with_wip_level
from flowgauge.scale.concurrency import run_concurrently
from flowgauge.scale.joins import join_lookup
from flowgauge.scale.running import so_far
from flowgauge.sources.files import (
    ScratchTables,
    exists,
    move,
    read_parquet,
    temporary_folder,
)

EVENT_FOLDER = "events"
_RECEIPT_FOLDER = "erased"
_RECEIPT_SCHEMA = "event_date date, erased bigint"


def deleted_cards(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each `card_id` in `events` but not `cards`, ignoring space padding and ASCII case.

    Ids are normalized so that inconsistent formatting never purges an existing card's events.
    """
    normalized_id = F.translate(
        F.trim("card_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    event_cards = (
        events.where(has_fields("card_id"))
        .select("card_id")
        .distinct()
        .withColumn("id", normalized_id)
    )
    return event_cards.join(
        cards.select(normalized_id.alias("id")), "id", "left_anti"
    ).select("card_id")


def purge(events: DataFrame, metrics_dir: str, cards: DataFrame, out: str) -> None:
    """Write the events and the three snapshots in `metrics_dir` to `out`, excluding deleted cards.

    `out` is a metrics directory with the history under `events`. Only daily counts of purged events
    are retained. If `out` exists, it is left unchanged and must not contain any deleted cards.
    """
    spark = events.sparkSession
    if exists(spark, out):
        if not deleted_cards(read_purged(spark, out), cards).isEmpty():
            raise ValueError(
                f"{out} holds cards that were deleted since; purge it to a new folder"
            )
        return
    parent_dir = posixpath.dirname(out.rstrip("/")) or "."
    with ScratchTables() as scratch, temporary_folder(
        spark, "purging", parent_dir
    ) as staging_dir:
        deleted_ids = scratch.table(deleted_cards(events, cards), "deleted-cards")
        deleted_events = scratch.table(
            join_lookup(events, deleted_ids, "card_id", "left_semi"), "erased"
        )

        def exclude_deleted(rows: DataFrame) -> DataFrame:
            return join_lookup(rows, deleted_ids, "card_id", "left_anti").select(
                rows.columns
            )

        hourly_throughput = snapshots.read_throughput(
            spark, f"{metrics_dir}/{snapshots.THROUGHPUT_FOLDER}"
        )
        wip_timeline = snapshots.read_wip(spark, metrics_dir)
        wip_changes = _subtract_counts(
            wip_timeline, wip_moves(deleted_events), "entered", "completed"
        )
        tables = {
            EVENT_FOLDER: exclude_deleted(events),
            snapshots.CYCLE_FOLDER: exclude_deleted(
                snapshots.read_cycle_times(spark, metrics_dir)
            ),
            snapshots.THROUGHPUT_FOLDER: _subtract_counts(
                hourly_throughput, throughput(deleted_events), "completed"
            ),
            snapshots.WIP_FOLDER: with_wip_level(wip_changes),
            _RECEIPT_FOLDER: _aggregate_by_date(
                deleted_events, "ts", F.count("*").alias("erased")
            ),
        }
        run_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_dir}/{name}"),
            [*tables],
        )
        move(spark, staging_dir, out)


def read_purged(spark: SparkSession, path: str) -> DataFrame:
    """Read the events retained after a purge."""
    return read_parquet(spark, f"{path}/{EVENT_FOLDER}", EVENT_SCHEMA)


def compute_daily_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Return `erased` and `kept` event counts and the post-purge metrics per UTC date.

    Events with a null timestamp are grouped into a separate row with null metrics.
    """
    hourly_throughput = snapshots.read_throughput(
        spark, f"{path}/{snapshots.THROUGHPUT_FOLDER}"
    )
    end_of_day_wip = F.max_by("wip", "window_start").alias("wip")
    daily = read_parquet(spark, f"{path}/{_RECEIPT_FOLDER}", _RECEIPT_SCHEMA)
    for daily_metric in (
        _aggregate_by_date(read_purged(spark, path), "ts", F.count("*").alias("kept")),
        _aggregate_by_date(
            hourly_throughput, "window_start", F.sum("completed").alias("completed")
        ),
        _aggregate_by_date(
            snapshots.read_cycle_times(spark, path),
            "done_at",
            F.count("*").alias("cycles"),
        ),
        _aggregate_by_date(
            snapshots.read_wip(spark, path), "window_start", end_of_day_wip
        ),
    ):
        daily = daily.unionByName(daily_metric, allowMissingColumns=True)

    counts = (
        total(name).alias(name) for name in ("erased", "kept", "completed", "cycles")
    )
    filled_wip = F.coalesce(
        F.last("wip", ignorenulls=True).over(so_far("event_date")), F.lit(0)
    )
    metrics = {
        "completed": F.col("completed"),
        "cycles": F.col("cycles"),
        "wip": filled_wip,
    }
    return (
        daily.groupBy("event_date")
        .agg(*counts, F.max("wip").alias("wip"))
        .withColumns(
            {
                name: F.when(has_fields("event_date"), value)
                for name, value in metrics.items()
            }
        )
    )


def _subtract_counts(
    stored: DataFrame, deleted: DataFrame, *count_cols: str
) -> DataFrame:
    """Subtract counts per window, dropping empty windows to match a full recomputation."""
    window_cols = [name for name in deleted.columns if name not in count_cols]
    return (
        stored.select(deleted.columns)
        .union(deleted.withColumns({name: -F.col(name) for name in count_cols}))
        .groupBy(window_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .where(sum(map(F.col, count_cols)) > 0)
    )


def _aggregate_by_date(rows: DataFrame, timestamp: str, agg_expr: Column) -> DataFrame:
    return rows.groupBy(utc_date(timestamp).alias("event_date")).agg(agg_expr)
