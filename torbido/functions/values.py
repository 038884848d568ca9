"""Parsing of numbers and times sent as text, with no exceptions on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with a point: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ISO 8601 with a zone (Z or +hh:mm) and the plain 'yyyy-MM-dd HH:mm:ss' form.
ISO_ZONED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$"
PLAIN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_text_to_double(col: Column | str) -> Column:
    """A trimmed decimal string as a double, else NULL ("3,25" and "n/d" give NULL)."""
    text = F.trim(_c(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_time_text(col: Column | str) -> Column:
    """Timestamp from ISO 8601 with zone, or 'yyyy-MM-dd HH:mm:ss' read as UTC; else NULL."""
    text = _c(col)
    zoned = F.when(text.rlike(ISO_ZONED_PATTERN), text)
    plain = F.when(text.rlike(PLAIN_TIME_PATTERN), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
    return F.coalesce(zoned, plain).try_cast("timestamp")


def is_nan_or_null(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | F.isnan(c)


def is_number(col: Column | str) -> Column:
    """True for a non-NULL, non-NaN double."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)
