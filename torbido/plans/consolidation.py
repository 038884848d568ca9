"""One clean reading history out of every place that readings come from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.functions.names import name_key, name_key_text
from torbido.plans.preparation import catalog_of
from torbido.plans.quality import upsert_current_readings
from torbido.plans.streams import ingest_csv_exports, land_messages
from torbido.schema import READING_FIELDS, ROLES
from torbido.workspace import materialize, new_run_dir

I, M, S, TM = ROLES.id, ROLES.machine, ROLES.sensor, ROLES.time

#: Where readings come from; of otherwise equal versions the earlier source's is kept.
SOURCES = ("database", "export", "stream")


def merge_sources(readings: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """The current version of each reading id, and the rows set aside with their ``reason``.

    ``readings`` has the reading fields and ``source``.  Sensor names become the catalogue
    name (of ``names``) that they spell, and machine ids are lower-cased.
    """
    lookup = F.create_map(*[F.lit(x) for n in sorted(names) for x in (name_key_text(n), n)])
    # Names are matched once per spelling; adaptive execution broadcasts the few spellings.
    spellings = readings.where(F.col(S).isNotNull()).select(S).distinct().select(
        F.col(S).alias("spelling"), F.element_at(lookup, name_key(S)).alias("canonical"))
    reason = F.lit(None).cast("string")
    for column, text in (("canonical", "unknown sensor"), (TM, "no measurement time"), (M, "no machine"), (I, "no id")):
        reason = F.when(F.col(column).isNull(), text).otherwise(reason)
    checked = materialize(readings.join(spellings, F.col(S) == F.col("spelling"), "left")
                          .withColumn("reason", reason).drop("spelling"), "consolidation")
    good = checked.where(F.col("reason").isNull()).withColumns({S: F.col("canonical"), M: F.lower(M)})
    preference = -F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("source"))
    version = F.struct("updatedAt", "createdAt", "valore", preference.alias("preference"), M, TM, S, "tipo_dato", "source")
    best = good.groupBy(I).agg(F.max(version).alias("v")).select(I, "v.*")
    return (best.select(*READING_FIELDS, "source"),
            checked.where(F.col("reason").isNotNull()).select(*READING_FIELDS, "source", "reason"))


def consolidate_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The database export, the CSV exports and the message stream merged into one reading history.

    The history and the rows set aside are written as ``readings`` and ``quarantine`` under
    ``out_dir`` (a fresh run folder by default).
    """
    out_dir = out_dir or new_run_dir(spark, "history")
    rows = None
    for source, read in zip(SOURCES, (upsert_current_readings, ingest_csv_exports, land_messages)):
        part = read(spark, tables_dir).select(*READING_FIELDS, F.lit(source).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    history, rejected = merge_sources(rows, catalog_of(spark, tables_dir).names)
    rejected.write.parquet(os.path.join(out_dir, "quarantine"))
    history.write.parquet(os.path.join(out_dir, "readings"))
    return spark.read.parquet(os.path.join(out_dir, "readings"))
