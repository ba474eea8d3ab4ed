"""Reconcile streaming throughput with the archive, which retains the events dropped as late."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.events import latest_event_time
from flowgauge.functions.times import MINUTE, add_seconds
from flowgauge.model import DEFAULT_LATENESS_MINUTES, DEFAULT_WINDOW
from flowgauge.operators.throughput import completions, throughput
from flowgauge.streaming.archive import archive_events
from flowgauge.streaming.consumer import Consumer
from flowgauge.streaming.throughput import store_throughput


def count_and_archive(consumer: Consumer, out: str) -> StreamingQuery:
    """Consume all available topic records into the `throughput` and `events` sinks under `out`."""
    consumer = consumer.writing_to(out)

    def configure_sink(name: str) -> tuple[Consumer, str]:
        sink_consumer = replace(
            consumer, checkpoint=f"{consumer.checkpoint}/{name}", drain=True
        )
        return sink_consumer, f"{out}/{name}"

    store_throughput(*configure_sink("throughput")).awaitTermination()
    return archive_events(*configure_sink("events"))


def reconcile(
    stored: DataFrame,
    archive: DataFrame,
    window: str = DEFAULT_WINDOW,
    lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
) -> DataFrame:
    """Return `stored`, `recounted` and `dropped` per finalized window with archived completions.

    Both jobs should have processed the same records; otherwise consumer lag shows as a discrepancy.
    """
    completion_events = completions(archive)
    watermark = add_seconds(
        latest_event_time(completion_events), -lateness_minutes * MINUTE
    )
    finalized = throughput(completion_events, window).where(
        F.col("window_end") <= watermark
    )
    stored_count = F.coalesce("completed", F.lit(0))
    join_keys = ["window_start", "window_end"]
    return (
        finalized.withColumnRenamed("completed", "recounted")
        .join(stored, join_keys, "left")
        .select(*join_keys, stored_count.alias("stored"), "recounted")
        .withColumn("dropped", F.col("recounted") - F.col("stored"))
    )
