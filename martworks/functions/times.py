"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def from_epoch_millis(value: Column) -> Column:
    return F.timestamp_add("MILLISECOND", value, F.expr(_EPOCH))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    return floor_div(micros_between(F.expr(_EPOCH), timestamp), micros(width))


def slot_start(bucket_index: Column, width: timedelta) -> Column:
    return from_epoch_millis(bucket_index * millis(width))
