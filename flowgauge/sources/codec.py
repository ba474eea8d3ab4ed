"""Serialize events to and from keyed JSON records. All functions support batch and streaming."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.times import ISO_MICROSECONDS, parse_iso_timestamp
from flowgauge.model import EVENT_FIELDS, WIRE_EVENT_SCHEMA

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_MICROSECONDS,
    "timeZone": "UTC",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<{WIRE_EVENT_SCHEMA}, {_SENTINEL_FIELD} boolean>>, fault string"


def encode_events(events_df: DataFrame) -> DataFrame:
    """Encode each event as `msg_key` (the card ID) and `msg_value` (all six fields as JSON).

    Null fields are included. A timestamp `ts` keeps its microseconds; a string `ts` is unchanged.
    """
    return events_df.select(
        F.col("card_id").alias("msg_key"),
        F.to_json(F.struct(*EVENT_FIELDS), _WRITE_OPTIONS).alias("msg_value"),
    )


def parse_records(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse `msg_value` into six string fields and `well_formed`, retaining the `keep` columns.

    Returns one row per input row. All six fields are null unless the value is a single JSON object.
    """
    # The generator blocks predicate pushdown. Without it, each downstream filter on a field would
    # parse the JSON again.
    event = F.explode(F.array(_parse_json_object(F.col("msg_value").cast("string"))))
    fields = (f"event.{field}" for field in EVENT_FIELDS)
    return records_df.select(*keep, event.alias("event")).select(
        *keep, *fields, F.col("event").isNotNull().alias("well_formed")
    )


def decode_events(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode records into typed events plus the `keep` columns. Unparseable fields are null."""
    parsed_df = parse_records(records_df, keep)
    return parsed_df.withColumn("ts", parse_iso_timestamp(F.col("ts"))).drop(
        "well_formed"
    )


def decode_matching(
    records_df: DataFrame, field: str, values: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Decode only the events whose `field` is in `values`, which must be plain words.

    A record can only match if its payload contains one of the values or a Unicode escape, so a
    substring prefilter drops most records before parsing.
    """
    payload = F.col("msg_value").cast("string")
    may_match = payload.contains("\\u")
    for value in values:
        may_match |= payload.contains(value)
    events_df = decode_events(records_df.where(may_match), keep)
    return events_df.where(F.col(field).isin(*values))


def extract_raw_field(field: str) -> Column:
    """Extract one field from a raw record without validation, which is sufficient for sampling."""
    return F.get_json_object(F.col("msg_value").cast("string"), f"$.{field}")


def _parse_json_object(payload: Column) -> Column:
    # from_json ignores trailing text. To detect it, wrap the payload in an array whose name and
    # final sentinel are unguessable: the sentinel is second only if the payload is a single value.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        payload,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["fault"].isNull()
            & F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        )

    valid_envelopes = F.filter(
        F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)), is_valid
    )
    return F.get(F.get(valid_envelopes, 0)[_SENTINEL_FIELD], 0)
