"""Time expressions: device-time validation, arrival buckets, UTC output.

Device times are meant to be ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC. The shape
is checked by a pattern and the calendar by a strict parse, whose ``X``
offset letter reads the literal ``Z`` as UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact device-time shape: four-digit year, three fraction digits, literal T and Z.
DEVICE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
DEVICE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Output text form of event times.
SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def device_time_reason(device_time: Column) -> Column:
    """'missing', 'format', 'calendar', or null when the device time is valid."""
    parsed = F.try_to_timestamp(device_time, F.lit(DEVICE_TIME_FORMAT))
    return (F.when(device_time.isNull(), F.lit("missing"))
            .when(~device_time.rlike(DEVICE_TIME_SHAPE), F.lit("format"))
            .when(parsed.isNull(), F.lit("calendar")))


def device_timestamp(device_time: Column) -> Column:
    """Timestamp of a valid device time (milliseconds kept), else null."""
    return F.when(device_time.rlike(DEVICE_TIME_SHAPE),
                  F.try_to_timestamp(device_time, F.lit(DEVICE_TIME_FORMAT)))


def whole_seconds(ts: Column) -> Column:
    """A timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def bucket(ts: Column, interval_s: int | Column) -> Column:
    """Arrival bucket: floor of epoch seconds / interval (a batch or tick id)."""
    seconds = F.unix_seconds(ts)
    interval = F.lit(interval_s) if isinstance(interval_s, int) else interval_s
    return ((seconds - F.pmod(seconds, interval)) / interval).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_day_of_bucket(bucket_id: Column, interval_s: int) -> Column:
    """UTC date of the start of a bucket."""
    return F.date_from_unix_date(F.floor(bucket_id * F.lit(interval_s) / F.lit(86400)).cast("int"))


def seconds_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, in the session zone (UTC)."""
    return F.date_format(ts, SECOND_TEXT_FORMAT)


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
