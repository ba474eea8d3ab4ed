"""Tests for Kafka and folder topics. With no broker, Kafka tests cover only options and columns."""

import pytest

from flowgauge.jobs.publishing import publish, find_unpublished
from flowgauge.operators.quality import validate_records
from flowgauge.sources.codec import decode_events
from flowgauge.sources.topic import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.build import at, created, done, make_df, history, make_records_df
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("spark")

# Placeholder address; the tests never connect to it.
BROKER = "broker.invalid:9092"


def test_kafka_source_options():
    assert KafkaTopic(BROKER).source_options("latest", tasks=16) == {
        "kafka.bootstrap.servers": BROKER,
        "subscribe": "board.events",
        "startingOffsets": "latest",
        "minPartitions": "16",
    }


def test_kafka_source_supports_starting_timestamp():
    options = KafkaTopic(BROKER).source_options(at("00:00:01.5"), tasks=1)
    assert options["startingTimestamp"] == "1767225601500"
    assert "startingOffsets" not in options


def test_custom_kafka_options_override_defaults():
    topic = KafkaTopic(BROKER, "other", {"kafka.linger.ms": "0"})
    expected = {
        "kafka.bootstrap.servers": BROKER,
        "topic": "other",
        "kafka.linger.ms": "0",
    }
    assert topic.sink_options() == expected


def test_kafka_messages_round_trip_as_utf8():
    messages_df = to_kafka(make_df([("é", "漢")], "msg_key string, msg_value string"))
    assert rows(messages_df) == [("é".encode(), "漢".encode())]
    metadata_exprs = [
        "3 AS partition",
        "7L AS offset",
        "TIMESTAMP '2026-01-01 00:00:00Z' AS timestamp",
    ]
    assert rows(from_kafka(messages_df.selectExpr("*", *metadata_exprs))) == [
        (3, 7, at(), "é", "漢")
    ]


def test_publishing_appends_and_counts_every_row(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    event = created("A", "09:00")
    assert publish(history(event, event), topic) == 2
    assert publish(history(), topic) == 0
    assert publish(history(event), topic) == 1
    assert rows(decode_events(topic.read(spark))) == [event] * 3
    assert len(set(rows(topic.read(spark), "partition_no", "msg_offset"))) == 3


def test_find_unpublished_ignores_malformed_records():
    published_event = done("A", "09:00", "A-3")
    corrupted_event = done("B", "09:00", "B-3")
    pending = [
        done("C", "09:00"),
        corrupted_event,
        corrupted_event._replace(ts=at("10:00")),
    ]
    malformed_messages = [
        corrupted_event.as_json() + suffix
        for suffix in ('],"x":[', '],"complete":true}')
    ]
    assert (
        rows(validate_records(make_records_df(*malformed_messages)), "verdict")
        == [("malformed",)] * 2
    )
    records_df = make_records_df(
        published_event, corrupted_event.as_json()[:-1], *malformed_messages, pending[0]
    )
    assert (
        rows(find_unpublished(history(published_event, *pending, *pending), records_df))
        == pending
    )
