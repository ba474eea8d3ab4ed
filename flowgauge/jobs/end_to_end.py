"""End-to-end pipeline from the raw topic to the flow report."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.jobs.report import build_report_from_storage
from flowgauge.jobs.snapshots import write_snapshots
from flowgauge.sources.topic import Topic
from flowgauge.streaming.archive import archive_events, read_archive
from flowgauge.streaming.consumer import Consumer
from flowgauge.streaming.throughput import store_throughput


def run_report_pipeline(
    spark: SparkSession,
    topic: Topic,
    output_dir: str,
    target_minutes: float | None = None,
) -> DataFrame:
    """Consume all available records, update the tables under `output_dir` and build the report.

    Both consumers resume from their checkpoints, so later runs process only new records.
    """
    consumer = Consumer(spark, topic, start="earliest", drain=True)
    events_dir = f"{output_dir}/events"
    metrics_dir = f"{output_dir}/metrics"
    throughput_dir = f"{output_dir}/throughput"
    throughput_query = store_throughput(consumer, throughput_dir)
    try:
        archive_events(consumer, events_dir).awaitTermination()
        write_snapshots(read_archive(spark, events_dir), metrics_dir)
        throughput_query.awaitTermination()
    finally:
        throughput_query.stop()
    return build_report_from_storage(spark, metrics_dir, throughput_dir, target_minutes)
