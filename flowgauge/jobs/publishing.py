"""Publish events to the topic as JSON records keyed by card."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowgauge.model import EVENT_FIELDS
from flowgauge.scale.joins import anti_join
from flowgauge.sources.codec import encode_events, parse_records
from flowgauge.sources.topic import Topic


def publish(events: DataFrame, topic: Topic) -> int:
    """Publish each row unchanged as one record and return the count once all are written."""
    observation = Observation()
    topic.write(
        encode_events(events).observe(observation, F.count("*").alias("records"))
    )
    return observation.get["records"]


def find_unpublished(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct outbox rows whose `event_id` is not among the well-formed `records`.

    A row without an id cannot be matched to a topic record, so it is always returned.
    """
    return anti_join(
        outbox.select(*EVENT_FIELDS), parse_records(records), "event_id"
    ).distinct()
