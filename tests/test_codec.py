"""Tests for JSON encoding and decoding of events. The malformed payloads are synthetic."""

import json

import pytest

from flowgauge.sources.codec import decode_events, decode_matching, encode_events
from tests.build import Event, at, created, done, make_df, history, make_records_df
from tests.compare import collect_in_order, rows

pytestmark = pytest.mark.usefixtures("spark")

NULL_EVENT = Event(*[None] * 6)


def decode_payloads(*payloads):
    return [
        Event(*row)
        for row in collect_in_order(decode_events(make_records_df(*payloads)))
    ]


def test_payload_other_than_single_json_object_decodes_to_nulls():
    payloads = [
        None,
        "",
        "plain text",
        "42",
        "null",
        '[{"card_id": "A"}]',
        '{"card_id": "A", "event_type": "card_do',
        '{"card_id": "A"} and more',
        '{"card_id": "A"}, {"card_id": "B"}',
        "{'card_id': 'A'}",
        '{"card_id": "A"}],"x":[',
        '{"card_id": "A"}],"x":[{}',
        '{"card_id": "A"}],"complete":true}',
        '{"card_id": "A"},{"seal": ""}]}',
        '{}],"events":[{"card_id": "A"}',
    ]
    assert decode_payloads(*payloads) == [NULL_EVENT] * len(payloads)


def test_decode_matches_exact_top_level_keys_and_casts_values_to_string():
    payload = '{ "extra": {"event_id": "x"}, "Event_Type": "y",\n"to_status": true, "card_id": 17 }'
    assert decode_payloads(payload) == [
        NULL_EVENT._replace(card_id="17", to_status="true")
    ]


def test_timestamps_honour_offsets_and_default_to_utc():
    expected_timestamps = {
        "2026-01-01T09:00:00": at("09:00"),
        "2026-01-01 09:00:00Z": at("09:00"),
        "2026-01-01T09:00": at("09:00"),
        "2026-01-01T09:00:00.123456+02:00": at("07:00:00.123456"),
        "2026-01-01T09:00:00.5-0330": at("12:30:00.5"),
    }
    events = decode_payloads(
        *(json.dumps({"ts": raw_ts}) for raw_ts in expected_timestamps)
    )
    assert [event.ts for event in events] == list(expected_timestamps.values())


def test_invalid_timestamp_leaves_other_fields_intact():
    invalid_timestamps = [
        "junk",
        "2026-02-30T09:00:00",
        "2026-01-01T25:00",
        1767258000,
        "2026",
        "10:15",
        "now",
    ]
    events = decode_payloads(
        *(json.dumps({"card_id": "A", "ts": value}) for value in invalid_timestamps)
    )
    assert events == [NULL_EVENT._replace(card_id="A")] * len(invalid_timestamps)


def test_binary_payloads_are_read_as_utf8():
    records_df = make_df([('{"card_id": "é漢"}',)], "msg_value string")
    binary_df = records_df.withColumn("msg_value", records_df.msg_value.cast("binary"))
    assert rows(decode_events(binary_df), "card_id") == [("é漢",)]


def test_decode_matching_handles_json_escapes_and_ignores_matches_in_other_fields():
    escaped_payload = '{"card_id": "A", "event_type": "card\\u005fdone"}'
    records_df = make_records_df(
        escaped_payload, done("B", "09:00"), created("card_done", "09:00")
    )
    completions_df = decode_matching(records_df, "event_type", ["card_done"])
    assert rows(completions_df, "card_id") == [("A",), ("B",)]


def test_encode_keys_by_card_id_and_preserves_nulls_and_microseconds():
    [(key, value)] = rows(encode_events(history(created("A", "09:00:00.000001"))))
    assert key == "A"
    assert list(json.loads(value).items()) == [
        ("event_id", None),
        ("event_type", "card_created"),
        ("card_id", "A"),
        ("from_status", None),
        ("to_status", "todo"),
        ("ts", "2026-01-01T09:00:00.000001Z"),
    ]


def test_encode_decode_round_trip():
    events = [
        NULL_EVENT,
        Event("", " x ", 'a"b\\c', "line\nbreak\t\0", "é漢😀", at("23:59:59.999999")),
    ]
    assert collect_in_order(decode_events(encode_events(history(*events)))) == events
