"""Time expressions for compact ``yyyyMMddHHmmssSSS`` notification times.

All results are computed from the digits as UTC, independent of the session
time zone, and stay inside whole-stage code generation (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000

_COMPACT_PATTERN = r"^[0-9]{17}\z"
_HOUR_PATTERN = r"^[0-9]{10}\z"


def hour_bucket(text: Column) -> Column:
    """The first ten characters (``yyyyMMddHH``), unvalidated."""
    return F.substring(text, 1, 10)


def day_bucket(hour: Column) -> Column:
    """The first eight characters of an hour bucket (``yyyyMMdd``)."""
    return F.substring(hour, 1, 8)


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _day_millis(text: Column) -> Column:
    """Epoch milliseconds at midnight UTC of the ``yyyyMMdd`` prefix, or NULL."""
    day = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")
    return F.unix_date(day).cast("bigint") * F.lit(MILLIS_PER_DAY)


def compact_millis(text: Column) -> Column:
    """Strict ``yyyyMMddHHmmssSSS`` in UTC to epoch milliseconds.

    NULL unless the text is exactly 17 digits forming a valid calendar time:
    no leniency (month 13, 24 o'clock or second 60 are invalid).
    """
    hh, mi, ss, ms = (_digits(text, 9, 2), _digits(text, 11, 2),
                      _digits(text, 13, 2), _digits(text, 15, 3))
    valid = text.rlike(_COMPACT_PATTERN) & (hh < 24) & (mi < 60) & (ss < 60)
    millis = (_day_millis(text) + hh.cast("bigint") * MILLIS_PER_HOUR
              + mi.cast("bigint") * 60_000 + ss.cast("bigint") * 1_000 + ms.cast("bigint"))
    return F.when(valid, millis)


def request_millis(request_id: Column) -> Column:
    """Epoch milliseconds of the request time in the first 17 characters."""
    return F.when(F.length(request_id) >= 17, compact_millis(F.substring(request_id, 1, 17)))


def hour_start_millis(hour: Column) -> Column:
    """Epoch milliseconds at the start of a ``yyyyMMddHH`` hour in UTC, or NULL."""
    hh = _digits(hour, 9, 2)
    valid = hour.rlike(_HOUR_PATTERN) & (hh < 24)
    return F.when(valid, _day_millis(hour) + hh.cast("bigint") * MILLIS_PER_HOUR)


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its hour in UTC, whatever the session zone."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / MILLIS_PER_HOUR) * MILLIS_PER_HOUR)


def pattern_millis(text: Column, pattern: str) -> Column:
    """Epoch milliseconds of a time written in a caller's datetime pattern.

    The text is read in the session time zone; NULL when it does not parse.
    Compact patterns without separators before the fraction (such as the
    notification times) do not parse this way and go through
    ``compact_millis`` instead.
    """
    return F.unix_millis(F.try_to_timestamp(text, F.lit(pattern)))


def compact_timestamp(text: Column) -> Column:
    """The notification time as a TIMESTAMP, NULL when it is not a valid time."""
    return F.timestamp_millis(compact_millis(text))
