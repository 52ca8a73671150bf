"""Lenient date and time parsing and zone-free arithmetic on ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetload.functions.text import ISO_DATE_PATTERN, ISO_DATETIME_PATTERN, _col

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0


def parse_iso_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' with a real calendar day as a date; any other text is NULL, never an error."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_iso_datetime(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or ISO 'YYYY-MM-DDTHH:MM:SS[.fraction]' as ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock hours from ``start`` to ``end`` as a double; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_HOUR)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock days (fractional) from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(_MICROS_PER_DAY)


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, without any zone shift."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
