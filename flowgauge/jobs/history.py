"""Deduplicate, validate and merge events into the stored event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.model import EVENT_FIELDS, EVENT_SCHEMA, RECORD_ID, RECORD_SCHEMA
from flowgauge.operators.quality import VALID, deduplicate, validate_records
from flowgauge.scale.joins import anti_join
from flowgauge.sources.codec import decode_events
from flowgauge.sources.files import append_parquet, read_parquet, staged

_ARRIVAL_ORDER = ("appended_at", *RECORD_ID)


def write_deduplicated(events: DataFrame, output_dir: str) -> None:
    """Deduplicate the events and overwrite the `deduplicated` directory under `output_dir`."""
    deduplicate(events).write.parquet(f"{output_dir}/deduplicated", mode="overwrite")


def read_deduplicated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of `write_deduplicated`."""
    schema = f"{EVENT_SCHEMA}, copies bigint, versions bigint"
    return read_parquet(spark, f"{output_dir}/deduplicated", schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the event history. `origin` is "topic" for merged events and "history" otherwise."""
    events = read_parquet(spark, path, f"{EVENT_SCHEMA}, origin string")
    return events.fillna({"origin": "history"})


def merge_into_history(records: DataFrame, path: str) -> None:
    """Append the first record of each new event id to an unpartitioned history table.

    Existing files are never modified, and new ids are found by an anti-join against the table
    itself, so rerunning an interrupted merge completes it.
    """
    payload_fields = [field for field in EVENT_FIELDS if field != "event_id"]
    first_arrivals = (
        decode_events(records, keep=_ARRIVAL_ORDER)
        .where(has_fields("event_id"))
        .groupBy("event_id")
        .agg(F.min(F.struct(*_ARRIVAL_ORDER, *payload_fields)).alias("first"))
        .select(
            "event_id",
            *(F.col("first")[field].alias(field) for field in payload_fields),
        )
    )
    with staged(first_arrivals, "first-arrivals") as staged_events:
        new_events = anti_join(
            staged_events, read_history(records.sparkSession, path), "event_id"
        )
        append_parquet(new_events.withColumn("origin", F.lit("topic")), path)


def write_validated(records: DataFrame, output_dir: str) -> None:
    """Write valid typed events and quarantined raw records as two partitions under a new path.

    Both are written in one pass and one commit, so every record is in exactly one of them. Earlier
    output is never overwritten, because its records may have expired from the topic.
    """
    is_valid = F.col("verdict") == VALID
    validate_records(records).select(
        *_ARRIVAL_ORDER,
        *(F.when(is_valid, F.col(field)).alias(field) for field in EVENT_FIELDS),
        *(
            F.when(~is_valid, F.col(field)).alias(field)
            for field in ("msg_key", "msg_value")
        ),
        "verdict",
        F.when(is_valid, "valid").otherwise("quarantine").alias("output"),
    ).write.parquet(output_dir, partitionBy="output")


def read_valid(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid typed events written by `write_validated`."""
    schema = f"partition_no bigint, msg_offset bigint, {EVENT_SCHEMA}"
    return _read_output(spark, output_dir, "valid", schema)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the raw records quarantined by `write_validated`."""
    return _read_output(spark, output_dir, "quarantine", RECORD_SCHEMA)


def _read_output(
    spark: SparkSession, output_dir: str, partition: str, schema: str
) -> DataFrame:
    records = read_parquet(
        spark, output_dir, f"{schema}, verdict string, output string"
    )
    return records.where(F.col("output") == partition).drop("output")
