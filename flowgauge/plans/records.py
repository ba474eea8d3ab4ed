"""Queries that publish events to the topic and consume events from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgauge.jobs import compaction, history, publishing
from flowgauge.model import RECORD_ID
from flowgauge.plans.definitions import (
    EVENT_COLUMNS,
    WITH_HISTORY_AND_TOPIC,
    WITH_HISTORY,
    WITH_TOPIC,
)
from flowgauge.sources import codec, tables
from flowgauge.sources.files import new_scratch_path
from flowgauge.sources.topic import FolderTopic
from flowgauge.streaming import archive
from flowgauge.streaming.catch_up import catch_up_weekly
from flowgauge.streaming.consumer import Consumer

_MESSAGE = ["msg_key", "msg_value"]
_AS_RECORD = """card_id AS msg_key,
       to_json(struct_pack(event_id, event_type, card_id, from_status, to_status, ts := {ts}))::TEXT
           AS msg_value"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into one typed event row, even if its payload is malformed."""
    return codec.decode_events(tables.topic(data_dir).read(spark), RECORD_ID)


DECODE_EVENTS_SQL = (
    f"{WITH_TOPIC} SELECT partition_no, msg_offset, {EVENT_COLUMNS} FROM decoded"
)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a file-backed topic and return the parsed records."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publishing.publish(tables.read_outbox(spark, data_dir), topic)
    return codec.parse_records(topic.read(spark), ["topic", *_MESSAGE]).drop(
        "well_formed"
    )


PUBLISH_EVENTS_SQL = f"""
SELECT 'board.events' AS topic, {_AS_RECORD.format(ts="ts")}, {EVENT_COLUMNS} FROM outbox_events
"""


def resume_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the outbox events missing from the topic and return the parsed records."""
    output_topic = FolderTopic(new_scratch_path(spark, "topic"))
    published = tables.topic(data_dir).read(spark)
    publishing.publish(
        publishing.find_unpublished(tables.read_outbox(spark, data_dir), published),
        output_topic,
    )
    return codec.parse_records(output_topic.read(spark), _MESSAGE).drop("well_formed")


RESUME_PUBLISHING_SQL = f"""{WITH_TOPIC}
SELECT DISTINCT {_AS_RECORD.format(ts="ts")}, {EVENT_COLUMNS}
FROM outbox_events ANTI JOIN decoded USING (event_id)
"""


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history as keyed JSON records for a new consumer and return the decoded events."""
    output_path = new_scratch_path(spark, "replay")
    topic = FolderTopic(output_path)
    events = tables.read_event_stream(spark, data_dir)
    archive.publish_stream(
        events, topic, f"{output_path}/_checkpoint", drain=True
    ).awaitTermination()
    return codec.decode_events(topic.read(spark), _MESSAGE)


REPLAY_HISTORY_SQL = f"""{WITH_HISTORY}
SELECT {_AS_RECORD.format(ts="strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ')")}, {EVENT_COLUMNS} FROM history
"""


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic partitioned by event date, restarting after each weekly batch."""
    output_path = new_scratch_path(spark, "archive")
    consumer = Consumer(spark, tables.topic(data_dir), "earliest")
    catch_up_weekly(consumer, archive.archive_events, output_path)
    return archive.read_archive(spark, output_path)


ARCHIVE_EVENTS_SQL = f"""{WITH_TOPIC}
SELECT partition_no, msg_offset, {EVENT_COLUMNS}, day AS event_date FROM events
"""


def compact_event_archive(
    spark: SparkSession,
    data_dir: str,
    records_per_file: int = compaction.RECORDS_PER_FILE,
) -> DataFrame:
    """Archive the topic, compact small files after each weekly batch and return per-date stats."""
    output_path = new_scratch_path(spark, "archive")
    job = partial(compaction.archive_and_compact, records_per_file=records_per_file)
    catch_up_weekly(
        Consumer(spark, tables.topic(data_dir), "earliest"), job, output_path
    )
    return compaction.CompactedArchive(spark, output_path).inventory()


COMPACT_EVENT_ARCHIVE_SQL = f"""{WITH_TOPIC}
SELECT day AS event_date, count(*) AS records, count(DISTINCT event_id) AS distinct_events,
       min(ts) AS first_at, max(ts) AS last_at,
       ceil(records / {compaction.RECORDS_PER_FILE})::BIGINT AS files
FROM events GROUP BY day
"""


def merge_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, then insert new events from the topic, deduplicated by event ID."""
    output_path = new_scratch_path(spark, "history")
    tables.events(spark, data_dir).write.parquet(output_path)
    history.merge_into_history(tables.topic(data_dir).read(spark), output_path)
    return history.read_history(spark, output_path)


MERGE_TOPIC_INTO_HISTORY_SQL = f"""{WITH_HISTORY_AND_TOPIC}
SELECT {EVENT_COLUMNS}, 'history' AS origin FROM history
UNION ALL
SELECT {EVENT_COLUMNS}, 'topic' FROM new_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_no, msg_offset) = 1
"""
