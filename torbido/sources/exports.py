"""Parsing raw lines of CSV export files into typed readings.

Each export file starts with a header line naming the eight record fields.
Lines are parsed where they lie: a trailing carriage return and a leading
byte-order mark are removed, blank lines ignored, and each remaining line is
split on commas outside double quotes (``""`` inside quotes is a quote).  A
line is accepted when it has exactly eight fields with a parseable value and
times; otherwise it is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.schema import READING_FIELDS

HEADER = ",".join(READING_FIELDS)
# Time forms written by the exporter: ISO with milliseconds and Z, or plain.
EXPORT_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
EXPORT_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_POINT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A quoted run; a doubled quote inside a field just ends one run and starts the
# next, which is all that counting commas outside quotes needs.  A plain
# character class also keeps Java's regex engine from recursing per character
# on multi-kilobyte fields.
_QUOTED = r'"[^"]*"'
_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def clean_line(line: Column) -> Column:
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.regexp_replace(no_cr, "^\ufeff", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    outside = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(outside, ",", -1))


def _time(text: Column) -> tuple[Column, Column]:
    empty = text.isNull() | (text == "")
    iso = F.when(text.rlike(EXPORT_ISO), text)
    plain = F.when(text.rlike(EXPORT_PLAIN), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")))
    value = F.when(~empty, F.coalesce(iso, plain).try_cast("timestamp"))
    ok = empty | value.isNotNull()
    return value, ok


def _value(text: Column) -> tuple[Column, Column]:
    empty = text.isNull() | (text == "")
    nan = text == F.lit("NaN")
    number = F.when(text.rlike(DECIMAL_POINT), text.try_cast("double"))
    value = F.when(empty, F.lit(None).cast("double")).when(nan, F.lit(float("nan"))).otherwise(number)
    ok = empty | nan | number.isNotNull()
    return value, ok


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank data line; adds the eight fields and ``reason``
    (NULL for an accepted line; ``bad_header``, ``field_count``, ``bad_value``
    or ``bad_time`` otherwise)."""
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("_line"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", (F.col("_line") == F.lit(HEADER)).alias("_header_ok"))
    body = cleaned.where((F.col("line_no") > 1) & (F.trim(F.col("_line")) != ""))
    body = body.join(headers, on="file_name", how="left")
    schema = ", ".join(f"`{f}` string" for f in READING_FIELDS)
    parsed = body.select(
        "file_name", "line_no", "_header_ok", field_count(F.col("_line")).alias("_fields"),
        F.from_csv(F.col("_line"), schema, _CSV_OPTIONS).alias("_f"),
    )
    fields = {}
    checks = {}
    for f in READING_FIELDS:
        raw = F.col(f"_f.{f}")
        if f == "valore":
            fields[f], checks[f] = _value(raw)
        elif f in ("data_registrazione", "createdAt", "updatedAt"):
            fields[f], checks[f] = _time(raw)
        else:
            fields[f] = F.when(raw != "", raw)
    time_ok = checks["data_registrazione"] & checks["createdAt"] & checks["updatedAt"]
    reason = (
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.col("_fields") != 8, F.lit("field_count"))
        .when(~checks["valore"], F.lit("bad_value"))
        .when(~time_ok, F.lit("bad_time"))
    )
    return parsed.select("file_name", F.col("line_no").cast("long").alias("line_no"),
                         *[fields[f].alias(f) for f in READING_FIELDS], reason.alias("reason"))
