"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400
_HOUR = 3_600


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(_DAY * 1_000_000)).cast("int"))


def utc_week(col: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    day = utc_day(col)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def utc_hour(col: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / F.lit(_HOUR * 1_000_000)) * F.lit(_HOUR * 1_000_000))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / F.lit(1_000_000.0)


def plus_seconds(col: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_c(col)) + F.lit(int(seconds * 1_000_000)))
