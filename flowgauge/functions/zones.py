"""Local time calculations in a board's time zone."""

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowgauge.functions.times import DAY, HOUR, WEEK, seconds_between

# The epoch fell on a Thursday, three days into its Monday-based week.
_EPOCH_MONDAY_OFFSET = 3 * DAY
_WORKING_DAYS = 5


@functools.cache
def _get_iana_zones_sql() -> str:
    return ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))


def zone_or_utc(zone: str) -> Column:
    """Return the column's value if it exactly matches an IANA zone Spark supports, else UTC."""
    is_iana_name = F.expr(f"`{zone}` IN ({_get_iana_zones_sql()})")
    is_supported = F.expr(
        f"try_make_timestamp(2000, 1, 1, 0, 0, 0, `{zone}`) IS NOT NULL"
    )
    return F.when(is_iana_name & is_supported, F.col(zone)).otherwise("UTC")


def to_local_time(timestamp: str, zone: str) -> Column:
    """Shift a timestamp so that, rendered in UTC, it shows the local time for the `zone` column."""
    return F.from_utc_timestamp(timestamp, F.col(zone))


def hour_of_week(timestamp: str, zone: str) -> Column:
    """Return the hours since Monday 00:00 local time, from 0 to 167."""
    return F.floor(
        F.pmod(_local_seconds_since_epoch_monday(timestamp, zone), F.lit(WEEK)) / HOUR
    )


def working_seconds(
    start: str, end: str, zone: str, open_hour: int = 9, close_hour: int = 17
) -> Column:
    """Count the seconds of an interval that fall within local working hours, Monday to Friday.

    Subtracts the cumulative working seconds at each endpoint, so the cost does not depend on the
    interval's length. Daylight saving transitions occur at night, outside working hours.
    """
    workday_seconds = (close_hour - open_hour) * HOUR

    def cumulative_seconds(timestamp: str) -> Column:
        local_seconds = _local_seconds_since_epoch_monday(timestamp, zone)
        weekday = F.floor(F.pmod(local_seconds, F.lit(WEEK)) / DAY)
        day_elapsed = _clamp(
            F.pmod(local_seconds, F.lit(DAY)) - open_hour * HOUR, F.lit(workday_seconds)
        )
        week_elapsed = F.least(
            weekday * workday_seconds + day_elapsed,
            F.lit(_WORKING_DAYS * workday_seconds),
        )
        return (
            F.floor(local_seconds / WEEK) * (_WORKING_DAYS * workday_seconds)
            + week_elapsed
        )

    return _clamp(
        cumulative_seconds(end) - cumulative_seconds(start), seconds_between(start, end)
    )


def _local_seconds_since_epoch_monday(timestamp: str, zone: str) -> Column:
    return F.unix_seconds(to_local_time(timestamp, zone)) + _EPOCH_MONDAY_OFFSET


def _clamp(value: Column, upper_bound: Column) -> Column:
    return F.greatest(F.least(value, upper_bound), F.lit(0))
