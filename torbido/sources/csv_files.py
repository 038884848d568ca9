"""Reading files of readings written as CSV with a header (the training input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from torbido.functions.values import utc_time_text
from torbido.schema import READING_FIELDS, READING_SCHEMA

_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def read_readings(spark: SparkSession, path: str, schema: StructType | None = READING_SCHEMA,
                  encoding: str = "UTF-8", partitions: int | None = None) -> DataFrame:
    """Read reading CSV files (a file, folder or glob).

    With a ``schema`` (the reading record by default) no inference pass is made
    over the data; pass ``schema=None`` to infer column types instead.  Times
    without a zone are read in the session time zone.  ``partitions`` optionally
    rebalances the rows after the scan.
    """
    reader = spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.repartition(partitions) if partitions else df


def scan_readings(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every line of reading CSV files (a file, folder or glob), and why it isn't a reading if it isn't.

    Returns the eight fields, ``file``, ``line`` and ``reason``: ``field_count``, ``bad_value``
    or ``bad_time``, or NULL for a line that fits, which has no ``line``.  Empty text is NULL.  Numbers have a decimal
    point; times are ISO 8601 with a zone, or plain ones in UTC.  A file whose header doesn't
    name the fields in their order stops the job, since its columns would be mixed up.
    """
    schema = ", ".join(f"`{f}` string" for f in (*READING_FIELDS, "_line"))
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("encoding", encoding)
           .option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line").csv(path))
    texts = {f: F.when(F.col(f) != "", F.col(f)) for f in READING_FIELDS}
    fields = dict(texts, valore=F.when(texts["valore"].rlike(_NUMBER), texts["valore"].try_cast("double")))
    times = [f.name for f in READING_SCHEMA if f.dataType.typeName() == "timestamp"]
    fields |= {f: utc_time_text(texts[f]) for f in times}

    def unread(name: str):
        return texts[name].isNotNull() & fields[name].isNull()

    reason = (F.when(F.col("_line").isNotNull(), "field_count").when(unread("valore"), "bad_value")
              .when(F.greatest(*[unread(t) for t in times]), "bad_time"))
    line = F.coalesce("_line", F.to_csv(F.struct(*READING_FIELDS)))
    return raw.select(*[fields[f].alias(f) for f in READING_FIELDS], F.col("_metadata.file_path").alias("file"),
                      F.when(reason.isNotNull(), line).alias("line"), reason.alias("reason"))
