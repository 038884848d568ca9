"""Streaming sources of broker messages.

``kafka_messages`` subscribes to a topic; ``replay_messages`` streams archived
messages (parquet files with the Kafka source's columns) so the same queries
can be replayed from storage.  Both yield ``key, value, topic, partition,
offset, timestamp, timestampType``; arrival order is (timestamp, partition,
offset).
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to ``topic``; requires the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _as_glob(path: str) -> str:
    """A single file is given as a one-file glob: the file source otherwise
    takes the path for a base directory."""
    if os.path.isfile(path) and not _glob.has_magic(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return path


def replay_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream archived messages from parquet files (a file, folder or glob)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def arrival() -> Column:
    """Arrival-order key of a message."""
    return F.struct(F.col("timestamp").alias("ts"), F.col("partition").alias("p"), F.col("offset").alias("o"))
