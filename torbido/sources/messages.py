"""Decoding broker messages into reading records.

A message's ``value`` is a UTF-8 JSON object with the eight reading fields.
Three decoders cover the three ways the jobs read it:

* :func:`decode` -- the scoring job's permissive decoding: JSON types as
  Spark's JSON reader takes them, a quoted number is not a value, a JSON
  integer time is epoch seconds.  Never fails.
* :func:`decode` with ``lenient=True`` -- also reads decimal numbers sent as
  strings.
* :func:`decode_strict` -- the landing decoding: a value may be a number or a
  decimal string; a time must be an ISO 8601 string with a zone or
  ``yyyy-MM-dd HH:mm:ss`` (UTC); anything else is NULL.  :func:`classify`
  names the reason a message cannot be landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.functions.values import decimal_text_to_double, utc_time_text
from torbido.schema import READING_DDL, READING_FIELDS

_TEXT_DDL = ", ".join(f"{f} string" for f in READING_FIELDS)
_UTC = {"timeZone": "UTC", "allowNonNumericNumbers": "false"}
_TIMES = ("data_registrazione", "createdAt", "updatedAt")
POSITION = ("partition", "offset")
REASONS = ("not_object", "missing_field", "bad_time", "bad_value")
REQUIRED = ("id", "id_macchina", "nome_parametro", "data_registrazione")


def payload_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def is_object(text: Column) -> Column:
    """True when the text is one JSON object (not an array, scalar, broken JSON or more than one value)."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_object_keys(text).isNotNull(), F.lit(False))


def _typed(text: Column) -> Column:
    return F.from_json(text, READING_DDL, _UTC)


def _time(typed: Column, text: Column) -> Column:
    """A time as the JSON reader took it, if its text has a date and a time or is epoch seconds."""
    seconds = F.when(text.rlike(r"^\d{1,11}$"), text).try_cast("long")
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d") | (typed == F.timestamp_seconds(seconds)), typed)


def _texts(text: Column) -> Column:
    return F.from_json(text, _TEXT_DDL, _UTC)


def decode(messages: DataFrame, lenient: bool = False, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """The eight reading fields of every message, with the ``keep`` columns.

    Invalid JSON, arrays and scalars give all-NULL fields; unknown fields are
    ignored; strings are kept exactly.  With ``lenient``, a valore sent as a
    string holding a decimal number (trimmed) is read as that number.
    """
    text = payload_text("value")
    whole = is_object(text)
    base = messages.select(*keep, F.when(whole, _typed(text)).alias("_r"), F.when(whole, _texts(text)).alias("_t"))
    fields = [(_time(F.col(f"_r.{f}"), F.col(f"_t.{f}")) if f in _TIMES else F.col(f"_r.{f}")).alias(f)
              for f in READING_FIELDS]
    if lenient:
        fields[READING_FIELDS.index("valore")] = F.coalesce(
            F.col("_r.valore"), decimal_text_to_double(F.col("_t.valore"))).alias("valore")
    return base.select(*keep, *fields)


def decode_strict(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Landing decoding: numbers or decimal strings for valore, string times only.

    Also returns ``_valore_text`` and ``_time_text`` (the raw field texts) and
    ``_is_object`` for :func:`classify`.
    """
    text = payload_text("value")
    base = messages.select(*keep, _typed(text).alias("_r"), _texts(text).alias("_t"),
                           is_object(text).alias("_is_object"))
    out = []
    for f in READING_FIELDS:
        if f == "valore":
            c = F.coalesce(F.col("_r.valore"), decimal_text_to_double(F.col("_t.valore")))
        elif f in _TIMES:
            c = utc_time_text(F.col(f"_t.{f}"))
        else:
            c = F.col(f"_r.{f}")
        out.append(F.when(F.col("_is_object"), c).alias(f))
    return base.select(*keep, *out, F.col("_t.valore").alias("_valore_text"),
                       F.col("_t.data_registrazione").alias("_time_text"), "_is_object")


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first of not_object, missing_field, bad_time, bad_value
    that applies, or NULL for a message that can be landed."""
    missing = None
    for f in REQUIRED:
        c = F.col(f"`{f}`").isNull() if f != "data_registrazione" else F.col("_time_text").isNull()
        missing = c if missing is None else missing | c
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("data_registrazione").isNull(), F.lit("bad_time"))
        .when(F.col("_valore_text").isNotNull() & F.col("valore").isNull(), F.lit("bad_value"))
    )
    return decoded.withColumn("reason", reason)
