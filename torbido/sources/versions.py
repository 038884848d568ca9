"""Tables kept as a series of complete versions.

Each attempt to write a version goes to a folder of its own.  Only when it is
complete is it listed, as one row in one file, so readers never see a part of a
version, and what an interrupted attempt left behind is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "version long, attempt string"


def _listed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LIST).parquet(f"{root}/published")
    except AnalysisException:
        return None


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the newest complete version (lower than ``before``, if given), or None if there is none."""
    listed = _listed(spark, root)
    if listed is not None and before is not None:
        listed = listed.where(F.col("version") < before)
    return None if listed is None else listed.agg(F.max("version")).first()[0]


def publish(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as a version of the table under ``root``, unless that version is complete."""
    spark, root = df.sparkSession, root.rstrip("/")
    listed = _listed(spark, root)
    if listed is not None and not listed.where(F.col("version") == version).isEmpty():
        return
    attempt = f"{version}-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/attempts/{attempt}")
    spark.createDataFrame([(version, attempt)], _LIST).coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of the table under ``root``, the newest by default."""
    root = root.rstrip("/")
    version = newest_version(spark, root) if version is None else version
    if version is None:
        raise LookupError(f"no complete version under {root}")
    attempt = _listed(spark, root).where(F.col("version") == version).agg(F.min("attempt")).first()[0]
    return spark.read.parquet(f"{root}/attempts/{attempt}")


def read_versions(spark: SparkSession, root: str, after: int = -1, before: int | None = None) -> DataFrame | None:
    """Rows and ``version`` of the complete versions after ``after`` and before ``before``; None if there is none.

    Only these versions are read.  Their folders are listed on the driver, so ask for a bounded number.
    """
    root, listed = root.rstrip("/"), _listed(spark, root)
    if listed is None:
        return None
    wanted = listed.where((F.col("version") > after) & (F.lit(True) if before is None else F.col("version") < before))
    attempts = wanted.groupBy("version").agg(F.min("attempt").alias("attempt")).collect()
    if not attempts:
        return None
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/attempts/(\d+)-[^/]*/", 1).cast("long")
    return spark.read.parquet(*[f"{root}/attempts/{a}" for _, a in attempts]).withColumn("version", version)


def read_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all complete versions, with the number of their ``version``."""
    root = root.rstrip("/")
    schema = read_version(spark, root).schema
    complete = _listed(spark, root).groupBy("version").agg(F.min("attempt").alias("_attempt"))
    attempt = F.regexp_extract(F.col("_metadata.file_path"), "/attempts/([^/]+)/", 1)
    rows = spark.read.schema(schema).parquet(f"{root}/attempts/*").withColumn("_attempt", attempt)
    return rows.join(complete, "_attempt").drop("_attempt")
