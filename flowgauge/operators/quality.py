"""Data quality checks for the event log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import (
    earliest_event_time,
    enters_status,
    has_fields,
    is_type,
)
from flowgauge.functions.times import parse_iso_timestamp
from flowgauge.model import (
    CARD_CREATED,
    CARD_DONE,
    DOING,
    DONE,
    EVENT_FIELDS,
    EVENT_TYPES,
    STATUSES,
)
from flowgauge.scale.hot_keys import reduce_by_key
from flowgauge.scale.sequences import KeyedSequences
from flowgauge.sources.codec import parse_records

VALID = "ok"

# Deduplication keeps the first version of each event in this sort order.
_VERSION_ORDER = ("ts", "event_type", "card_id", "from_status", "to_status")
_STEP_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each record and add a `verdict`: the first validation rule it fails, or "ok"."""
    parsed = parse_records(records, keep=records.columns)
    violations = {
        "malformed": ~F.col("well_formed"),
        "missing_id": _is_blank("event_id") | _is_blank("card_id"),
        "bad_ts": ~has_fields("ts"),
        "unknown_type": _is_false_or_null(is_type(*EVENT_TYPES)),
        "unknown_status": _is_false_or_null(enters_status(*STATUSES))
        | ~F.col("from_status").isin(*STATUSES),
        "type_mismatch": is_type(CARD_DONE) != enters_status(DONE),
        "key_mismatch": _is_false_or_null(F.col("msg_key") == F.col("card_id")),
    }
    verdict = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items()),
        F.lit(VALID)
    )
    return parsed.withColumn("ts", parse_iso_timestamp(F.col("ts"))).withColumn(
        "verdict", verdict
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, adding counts of total `copies` and distinct `versions`.

    The earliest version is kept. Rows with a null id are duplicates only if all event fields match.
    """
    return reduce_by_key(
        events.select(*EVENT_FIELDS), "event_id", _get_earliest_versions
    )


def lifecycle_audit(events: DataFrame) -> DataFrame:
    """Return cards that violate the created, started, done lifecycle, with a flag per violation."""
    creations = F.col("creations")
    completions = F.col("completions")
    flags = {
        "no_creation": creations == 0,
        "repeated_creation": creations > 1,
        "repeated_completion": completions > 1,
        "done_before_created": ~_is_false_or_null(
            F.col("first_done") < F.col("last_created")
        ),
        "never_started": (completions > 0) & (F.col("starts") == 0),
    }
    return (
        events.where(has_fields("card_id"))
        .groupBy("card_id")
        .agg(
            F.count_if(is_type(CARD_CREATED)).alias("creations"),
            F.count_if(is_type(CARD_DONE)).alias("completions"),
            F.count_if(enters_status(DOING)).alias("starts"),
            earliest_event_time(CARD_DONE).alias("first_done"),
            F.max(F.when(is_type(CARD_CREATED), F.col("ts"))).alias("last_created"),
        )
        .withColumns(flags)
        .where(F.greatest(*flags))
        .select("card_id", creations, completions, *flags)
    )


def find_missing_steps(events: DataFrame) -> DataFrame:
    """Find the ranges of step numbers missing from each card's `<card>-<step>` event ids."""
    step_suffix = F.substring_index("event_id", "-", -1)
    card_id_length = F.length("event_id") - F.length(step_suffix) - 1
    steps = events.where(
        (card_id_length > 0) & step_suffix.rlike(_STEP_NUMBER_PATTERN)
    ).select(
        F.left("event_id", card_id_length).alias("card_id"),
        step_suffix.try_cast("bigint").alias("step"),
    )
    step = F.col("step")
    previous_step = F.coalesce(F.col("previous.step"), F.lit(0))
    return (
        KeyedSequences.of(steps, "card_id", ["step"])
        .with_previous()
        .where(step > previous_step + 1)
        .rows()
        .select(
            "card_id",
            (previous_step + 1).alias("first_missing"),
            (step - 1).alias("last_missing"),
            (step - previous_step - 1).alias("missing"),
        )
    )


def _get_earliest_versions(events: DataFrame) -> DataFrame:
    payload = F.struct(*_VERSION_ORDER)
    nulls_last_key = F.struct(
        *(part for name in _VERSION_ORDER for part in (~has_fields(name), F.col(name)))
    )
    return (
        events.groupBy(*EVENT_FIELDS)
        .count()
        .groupBy("event_id", F.when(~has_fields("event_id"), payload))
        .agg(
            F.min(nulls_last_key).alias("kept"),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("event_id", "kept.*", "copies", "versions")
        .select(*EVENT_FIELDS, "copies", "versions")
    )


def _is_blank(column_name: str) -> Column:
    return _is_false_or_null(F.col(column_name) != "")


def _is_false_or_null(condition: Column) -> Column:
    """Return whether a condition is false or null."""
    return ~condition.eqNullSafe(True)
