"""Stream events between the topic and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.times import utc_date
from flowgauge.model import EVENT_SCHEMA
from flowgauge.sources.codec import decode_events, encode_events
from flowgauge.sources.files import read_parquet
from flowgauge.sources.topic import Topic
from flowgauge.streaming.consumer import Consumer, launch

ARCHIVE_SCHEMA = (
    f"partition_no bigint, msg_offset bigint, {EVENT_SCHEMA}, event_date date"
)


def archive_events(consumer: Consumer, out: str) -> StreamingQuery:
    """Append every record to `out` exactly once, decoded and partitioned by its event's UTC date.

    No records are dropped: those without a valid timestamp go to the null partition. Each
    micro-batch is rebalanced by date, so a partition's file count scales with its data volume.
    """
    consumer = consumer.writing_to(out)
    events_df = decode_events(consumer.records(), keep=["partition_no", "msg_offset"])
    archive_df = events_df.withColumn("event_date", utc_date("ts")).hint(
        "rebalance", "event_date"
    )
    return consumer.append(archive_df, out, ["event_date"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived events, which serve as the event history for batch metrics."""
    return read_parquet(spark, path, ARCHIVE_SCHEMA)


def publish_stream(
    events_df: DataFrame, topic: Topic, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Publish a stream of events as keyed JSON records, resuming from `checkpoint`."""
    return launch(topic.stream_writer(encode_events(events_df)), checkpoint, drain)
