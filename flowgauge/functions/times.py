"""UTC time arithmetic that does not depend on the session's time zone.

Hours, days and weeks are indexed from the Unix epoch, so weeks start on Thursday at 00:00 UTC,
like Spark's own one-week windows. Durations are whole seconds: both timestamps are truncated to
the second before subtraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_TO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast is too lenient for event times: it parses "2026" as January 1 and "10:15"
    as today, and it uses the session time zone for strings without an offset.
    """
    utc = F.lit("Z")
    with_seconds = F.regexp_replace(text, _DATE_TO_MINUTE_PATTERN, "$0:00")
    normalized = (
        F.when(
            text.rlike(
                rf"{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, utc),
        )
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}{_OFFSET_PATTERN}\z"), with_seconds
        )
        .when(text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}\z"), F.concat(with_seconds, utc))
    )
    return F.try_to_timestamp(normalized)


def to_period_index(timestamp: str | Column, period_seconds: int) -> Column:
    """Return the index of the period of length `period_seconds` that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(period_index: str, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(F.col(period_index) * period_seconds)


def epoch_day_to_date(day: str) -> Column:
    """Convert days since the Unix epoch to a UTC date."""
    return F.date_from_unix_date(F.col(day).cast("int"))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_period_index(timestamp, DAY).cast("int"))


def truncate_to_seconds(timestamp: str | Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Return `seconds_between` in unrounded minutes."""
    return seconds_between(start, end) / MINUTE


def add_seconds(timestamp: str | Column, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)
