"""Splitting UTF-8 texts into words inside Python tasks, and small column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\x0b\x0c\r"

_UPPER = bytes(range(ord("A"), ord("Z") + 1))

#: Lower-cases A-Z and keeps everything else.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())

#: Lower-cases A-Z, keeps digits and all bytes of non-ASCII letters, blanks the rest.
LOWER_ALPHANUMERIC = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER
)


def words(text: bytes | None, table: bytes = LOWER) -> list[bytes]:
    """The words of a text between white space, after mapping its bytes through ``table``."""
    return text.translate(table).split() if text else []


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
