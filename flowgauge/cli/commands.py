"""CLI command handlers. Each handler's docstring is also its help text."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgauge import model
from flowgauge.jobs import (
    history,
    incremental,
    publishing,
    purging,
    reconciliation,
    snapshots,
)
from flowgauge.jobs.compaction import CompactedArchive
from flowgauge.jobs.end_to_end import run_report_pipeline
from flowgauge.jobs.report import as_json, as_text, build_report_from_storage
from flowgauge.jobs.retirement import TieredHistory
from flowgauge.plans.catalog import QUERIES
from flowgauge.sources.files import read_parquet, stream_parquet
from flowgauge.sources.topic import FolderTopic, KafkaTopic, Topic
from flowgauge.streaming import archive, cards, cycles, throughput, wip
from flowgauge.streaming.catch_up import catch_up_weekly
from flowgauge.streaming.consumer import Consumer

# Streaming job name -> (function, parameters it takes besides the consumer and output path).
STREAMING_JOBS = {
    "archive": (archive.archive_events, ()),
    "throughput-updates": (throughput.track_throughput, ("window",)),
    "distinct-throughput": (throughput.store_distinct_throughput, ("window",)),
    "board-throughput": (throughput.track_board_throughput, ("cards",)),
    "cycle-times": (cycles.store_cycle_times, ()),
    "cycle-percentiles": (cycles.track_cycle_percentiles, ("target_minutes",)),
    "wip": (wip.track_wip, ()),
    "card-state": (cards.track_card_state, ()),
    "sla-alerts": (cards.raise_sla_alerts, ("target_minutes",)),
    "flapping-cards": (cards.store_flapping_bursts, ()),
}
QUERY_SETTINGS = ("cutoff", "first_start", "window", "n", "targets", "records_per_file")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish an events table to the topic as JSON records keyed by card."""
    events = spark.read.parquet(args.events)
    topic = _build_topic(args)
    if args.resume:
        events = publishing.find_unpublished(events, topic.read(spark))
    print(f"{publishing.publish(events, topic)} records sent to {topic.name}")


def replay(spark: SparkSession, args: Namespace) -> None:
    """Stream a stored event history to the topic, resuming from the checkpoint on restart."""
    events = stream_parquet(spark, args.events, model.EVENT_SCHEMA)
    archive.publish_stream(
        events, _build_topic(args), args.checkpoint, args.drain
    ).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Count completions per window as they arrive."""
    consumer = _build_consumer(spark, args)
    if args.out:
        throughput.store_throughput(consumer, args.out, args.window).awaitTermination()
    else:
        throughput.show_throughput(consumer, args.window).awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that keeps its output table up to date from the topic."""
    job, param_names = STREAMING_JOBS[args.job]
    settings = {"window": args.window, "target_minutes": args.sla_minutes}
    if args.cards:
        settings["cards"] = read_parquet(spark, args.cards, model.CARD_SCHEMA)
    elif "cards" in param_names:
        raise ValueError(f"{args.job} needs --cards")
    job = partial(job, **{name: settings[name] for name in param_names})
    if args.by_week:
        catch_up_weekly(_build_consumer(spark, args), job, args.out)
    else:
        job(_build_consumer(spark, args), args.out).awaitTermination()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored cycle times and work-in-progress timeline."""
    metrics = snapshots.ALL_METRICS if args.with_throughput else snapshots.BATCH_METRICS
    snapshots.write_snapshots(_read_events(spark, args), args.out, metrics)


def report(spark: SparkSession, args: Namespace) -> None:
    """Summarise the stored metrics."""
    summary = build_report_from_storage(
        spark, args.metrics_dir, args.throughput, args.sla_minutes
    )
    print(as_json(summary) if args.json else as_text(summary))


def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Catch up with the topic, update all stored metrics and print the report as JSON."""
    summary = run_report_pipeline(spark, _build_topic(args), args.out, args.sla_minutes)
    print(as_json(summary))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's valid events and quarantine invalid records."""
    history.write_validated(_build_topic(args).read(spark), args.out)


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of an event history."""
    history.write_deduplicated(_read_events(spark, args), args.out)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's new events into a stored event history."""
    history.merge_into_history(_build_topic(args).read(spark), args.history)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history's hourly throughput with the topic's new and late completions."""
    incremental.backfill_throughput(
        _read_events(spark, args), _build_topic(args).read(spark), args.out
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Update the history's cycle times for cards with new events on the topic."""
    incremental.refresh_cycle_snapshot(
        _read_events(spark, args), _build_topic(args).read(spark), args.out
    )


def periods(spark: SparkSession, args: Namespace) -> None:
    """Update the history's status periods for cards with new events on the topic."""
    incremental.update_status_periods(
        _read_events(spark, args), _build_topic(args).read(spark), args.out
    )


def retire(spark: SparkSession, args: Namespace) -> None:
    """Move cards completed before a cutoff from the active history to cold storage."""
    tiered_history = TieredHistory(spark, args.out)
    tiered_history.start(_read_events(spark, args))
    tiered_history.retire(args.cutoff)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an event history and its snapshots, including throughput, without deleted cards."""
    existing_cards = read_parquet(spark, args.cards, model.CARD_SCHEMA)
    purging.purge(_read_events(spark, args), args.metrics_dir, existing_cards, args.out)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the archive's date partitions that have new records."""
    CompactedArchive(spark, args.archive).compact(args.records_per_file)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare stored throughput with counts recomputed from the archive."""
    stored_throughput = snapshots.read_throughput(spark, args.throughput)
    _write_or_show(
        reconciliation.reconcile(stored_throughput, _read_events(spark, args)), args.out
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    settings = {
        name: value for name, value in vars(args).items() if name in QUERY_SETTINGS
    }
    if (
        unsupported := settings.keys()
        - inspect.signature(QUERIES[args.name]).parameters.keys()
    ):
        raise ValueError(
            f"{args.name} does not take --{min(unsupported).replace('_', '-')}"
        )
    _write_or_show(QUERIES[args.name](spark, args.data, **settings), args.out)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    if (compacted_archive := CompactedArchive(spark, args.events)).has_merged_files():
        return compacted_archive.read().select(*model.EVENT_FIELDS)
    return read_parquet(spark, args.events, model.EVENT_SCHEMA)


def _build_topic(args: Namespace) -> Topic:
    if args.folder:
        return FolderTopic(args.folder, args.topic)
    return KafkaTopic(args.bootstrap, args.topic, dict(args.kafka_option))


def _build_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    return Consumer(
        spark,
        _build_topic(args),
        start=args.start,
        checkpoint=args.checkpoint,
        drain=args.drain,
        lateness_minutes=args.lateness_minutes,
        interval_seconds=args.interval_seconds,
    )
