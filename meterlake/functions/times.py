"""Date and time expressions for timezone-naive timestamps.

Meters record timestamps without a time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp``
interpret these values in the session time zone and shift any that fall in a daylight-saving gap.
These expressions avoid that conversion, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.sources.schemas import DROPOFF, PICKUP

MIN_TRIP_MINUTES = 1
MAX_TRIP_MINUTES = 180

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def microseconds(interval: Column) -> Column:
    """Convert an interval to integer microseconds."""
    return F.call_function("div", interval, F.expr(_MICROSECOND))


def seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return microseconds(interval) / 1e6


def to_epoch_micros(col_name: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, for calendar-independent arithmetic."""
    return microseconds(F.col(col_name) - F.expr(_EPOCH))


def from_epoch_micros(col_name: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_epoch_micros``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.col(col_name)


def duration() -> Column:
    """Return the interval from pickup to drop-off."""
    return F.col(DROPOFF) - F.col(PICKUP)


def duration_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return seconds(duration()) / 60


def has_plausible_duration() -> Column:
    """Return true for trips of 1 to 180 minutes. Other durations suggest a meter clock error."""
    return duration().between(minutes(MIN_TRIP_MINUTES), minutes(MAX_TRIP_MINUTES))


def pickup_date() -> Column:
    """Return the pickup date."""
    return F.to_date(PICKUP).alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return F.trunc(PICKUP, "month").alias("pickup_month")


def pickup_hour() -> Column:
    """Return the pickup hour of day (0 to 23)."""
    return F.hour(PICKUP).alias("pickup_hour")


def is_weekend() -> Column:
    """Return true for pickups on Saturday or Sunday."""
    return F.weekday(PICKUP) >= 5


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(col_name).cast("timestamp_ntz") + minutes(60) * F.hour(col_name)
