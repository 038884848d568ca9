"""Parsed input in two parts, written in one pass: rows that fit, and rows set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(parsed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``parsed`` once and read both parts back: rows whose ``reason`` is null, and the others.

    ``out_dir`` must be new.  It holds the folders ``accepted=true`` and ``accepted=false``, so a
    reader of one part skips the other.
    """
    marked = parsed.withColumn("accepted", F.col("reason").isNull())
    marked.write.partitionBy("accepted").parquet(out_dir)
    written = parsed.sparkSession.read.schema(marked.schema).parquet(out_dir)
    return written.where("accepted").drop("accepted", "reason"), written.where("not accepted").drop("accepted")
