"""Sensor names: safe column aliases and spelling-insensitive keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_accents(text: str) -> str:
    """Drop combining marks after compatibility decomposition (à -> a)."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def column_alias(sensor: str) -> str:
    """Column name for a sensor: the catalogue name with accents folded.

    Sensor names carry accented letters; wide tables and ML stages are easier
    to use with plain names, so ``PV16_TorbiditàAcquaChiarita`` becomes
    ``PV16_TorbiditaAcquaChiarita``.
    """
    return fold_accents(sensor).replace(".", "_")


def name_key_text(name: str | None) -> str | None:
    """Spelling-insensitive key: trimmed, NFKD, combining marks dropped, lower case."""
    if name is None:
        return None
    return fold_accents(name.strip()).lower()


def _keys(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Vectorised key of a sensor-name column (see :func:`name_key_text`).

    Spark has no Unicode normaliser, so this is an Arrow-batched Python
    function; callers apply it to distinct names, not to every reading.
    """
    udf = pandas_udf(_keys, T.StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
