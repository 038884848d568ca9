"""The reading record and the column roles used across the library."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight fields of one reading, in record order.
READING_FIELDS = (
    "id",
    "id_macchina",
    "valore",
    "data_registrazione",
    "createdAt",
    "updatedAt",
    "nome_parametro",
    "tipo_dato",
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("id_macchina", T.StringType()),
        T.StructField("valore", T.DoubleType()),
        T.StructField("data_registrazione", T.TimestampType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("nome_parametro", T.StringType()),
        T.StructField("tipo_dato", T.StringType()),
    ]
)

READING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA.fields)


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play each role in a reading table."""

    id: str = "id"
    machine: str = "id_macchina"
    value: str = "valore"
    time: str = "data_registrazione"
    created: str = "createdAt"
    updated: str = "updatedAt"
    sensor: str = "nome_parametro"
    kind: str = "tipo_dato"


ROLES = Roles()
