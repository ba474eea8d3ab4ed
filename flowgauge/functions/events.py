"""Predicates on event rows. String matching is case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def enters_status(*statuses: str) -> Column:
    """Check whether the event moves its card into one of the given statuses."""
    return F.col("to_status").isin(*statuses)


def has_fields(first_field: str, *other_fields: str) -> Column:
    """Check whether all the given fields are non-null."""
    all_present = F.col(first_field).isNotNull()
    for field in other_fields:
        all_present &= F.col(field).isNotNull()
    return all_present


def earliest_event_time(event_type: str) -> Column:
    """Return an aggregate expression for the earliest timestamp of the given event type."""
    return F.min(F.when(is_type(event_type), F.col("ts")))


def latest_event_time(events: DataFrame) -> Column:
    """Return the latest event timestamp, used as the current time to keep results reproducible."""
    return events.agg(F.max("ts")).scalar()
