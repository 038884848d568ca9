"""Keeping the message topic beyond what the broker holds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.functions.timeparts import utc_day
from torbido.operators.ordering import with_previous
from torbido.sources import tables
from torbido.sources.archive import archive_messages, replay_archive
from torbido.streaming.runner import run_through, run_to_end, start_append
from torbido.streaming.sources import replay_messages
from torbido.workspace import new_run_dir


def archived_days(messages: DataFrame) -> DataFrame:
    """Per topic, partition and UTC day: messages, their bytes and offsets, and how many offsets are missing before them."""
    # The previous offset is looked up in buckets of a million offsets, for which the offset stands in as a time.
    placed = messages.select("topic", "partition", "offset", utc_day("timestamp").alias("day"),
                             F.octet_length("value").cast("long").alias("bytes"),
                             F.timestamp_micros("offset").alias("place"))
    before = with_previous(placed, ["topic", "partition"], ["place"], ["offset"], bucket_seconds=1)
    skipped = F.coalesce(F.col("offset") - F.col("prev_offset") - 1, F.lit(0))
    return before.groupBy("topic", "partition", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("bytes"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.sum(skipped).alias("missing"))


def archive_topic(spark: SparkSession, tables_dir: str, max_per_batch: int | None = None) -> DataFrame:
    """Archive the message topic, stream the archive again from its start, and count what came by day."""
    run = new_run_dir(spark, "archive")
    root, replayed = os.path.join(run, "archive"), os.path.join(run, "replayed")
    messages = replay_messages(spark, tables.table_path(tables_dir, "messages"))
    run_to_end(archive_messages(messages, root, os.path.join(run, "archiving"), trigger=None))
    again = replay_archive(spark, root, max_per_batch=max_per_batch)
    run_through(start_append(again, replayed, os.path.join(run, "replaying"), trigger="0 seconds"))
    return archived_days(spark.read.parquet(replayed))
