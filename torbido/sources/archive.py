"""An archive of message topics that can be streamed again like the topic itself.

:func:`archive_messages` stores every message once, with all its fields.  :func:`replay_archive`
streams them with the topic's columns, from any offset per partition and in batches of
limited size, so jobs run on old messages as they run on a live topic.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from torbido.sources.versions import publish, read_all_versions, read_version
from torbido.streaming.runner import start_batches

FIELDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
_ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])


def archive_messages(messages: DataFrame, root: str, checkpoint: str, trigger: str | None = "3 seconds") -> StreamingQuery:
    """Start a query that stores each batch of a message stream as a version of the archive under ``root``.

    Files hold disjoint ranges of offsets, which an index lists.  A batch that is repeated after a
    failure is stored once.  Keep one ``checkpoint`` per archive, since it numbers the batches.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        place = ("topic", "partition", "offset")
        publish(batch.select(*_ARROW.names).repartitionByRange(*place).sortWithinPartitions(*place),
                f"{root}/messages", batch_id)
        stored = read_version(batch.sparkSession, f"{root}/messages", batch_id)
        publish(stored.groupBy("topic", "partition", F.col("_metadata.file_path").alias("file")).agg(
            F.min("offset").alias("first"), F.max("offset").alias("last")).coalesce(1), f"{root}/ranges", batch_id)

    return start_batches(messages, checkpoint, store, trigger)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages as a table."""
    return read_all_versions(spark, f"{root}/messages").drop("version")


def replay_archive(spark: SparkSession, root: str, starting_offsets: dict[str, dict[int, int]] | None = None,
                   max_per_batch: int | None = None) -> DataFrame:
    """Stream the archive under ``root`` in place of its topics.

    ``starting_offsets`` has the first offset wanted by topic and partition; partitions that it doesn't name start at
    their first message.  A batch holds ``max_per_batch`` messages at most.  Within a partition messages come in
    the order of their offsets.  Messages archived meanwhile follow.

    Spark reads all that is there in one go if asked for ``availableNow``; to keep to the limit, start the query with an
    interval and end it with :func:`torbido.streaming.runner.run_through`.  Executors read the files with
    Arrow, so ``root`` must be a mounted folder or an address that Arrow knows, such as s3:// or hdfs://.
    """
    spark.dataSource.register(ArchivedMessages)
    reader = spark.readStream.format("archived_messages").option("path", root)
    if starting_offsets:
        reader = reader.option("startingOffsets", json.dumps(starting_offsets))
    if max_per_batch is not None:
        if max_per_batch < 1:
            raise ValueError("a batch must hold at least one message")
        reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
    return reader.load()


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return fs.LocalFileSystem(), path


def _table(folder: str) -> list[dict]:
    """The rows of a small Parquet folder."""
    files, path = _opened(folder)
    if files.get_file_info(path).type == fs.FileType.NotFound:
        return []
    return ds.dataset(path, filesystem=files, format="parquet").to_table().to_pylist()


@dataclass
class OffsetRange(InputPartition):
    """Offsets ``first`` to ``last`` of a partition, and the files that may hold them."""

    topic: str
    partition: int
    first: int
    last: int
    files: list[str]


class ArchivedMessages(DataSource):
    """The archive as a streaming source, for Spark's ``readStream``."""

    @classmethod
    def name(cls) -> str:
        return "archived_messages"

    def schema(self) -> str:
        return FIELDS

    def streamReader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)


class ArchiveReader(DataSourceStreamReader):
    """Plans batches by the index.  An offset is ``{topic: {partition: next message}}``, as in a Kafka source."""

    def __init__(self, options):
        self.root = options["path"].rstrip("/")
        self.wanted = json.loads(options.get("startingOffsets", "{}"))
        limit = options.get("maxOffsetsPerTrigger")
        self.limit = None if limit is None else int(limit)
        self.ranges: dict[tuple[str, str], list[tuple[int, int, str]]] = {}
        self.known: set[int] = set()
        self.reached: dict | None = None
        self.turn = 0

    def _refresh(self) -> None:
        """Add the ranges of versions that were published since the last look."""
        attempts: dict[int, str] = {}
        for row in _table(f"{self.root}/ranges/published"):
            if row["version"] not in self.known:
                attempts[row["version"]] = min(row["attempt"], attempts.get(row["version"], row["attempt"]))
        for version, attempt in attempts.items():
            for r in _table(f"{self.root}/ranges/attempts/{attempt}"):
                self.ranges.setdefault((r["topic"], str(r["partition"])), []).append((r["first"], r["last"], r["file"]))
            self.known.add(version)
        for found in self.ranges.values():
            found.sort()

    def initialOffset(self) -> dict:
        return self.wanted

    def latestOffset(self) -> dict:
        self._refresh()
        if self.reached is None:
            self.reached = self.initialOffset()
        end = {topic: dict(parts) for topic, parts in self.reached.items()}
        waiting = []
        for (topic, partition), ranges in sorted(self.ranges.items()):
            at = end.get(topic, {}).get(partition, 0)
            ahead = [(max(first, at), last) for first, last, _ in ranges if last >= at]
            if ahead:
                waiting.append((topic, partition, min(ahead)[0], max(last for _, last in ahead) + 1))
        left, self.turn = self.limit, self.turn + 1
        shift = self.turn % max(len(waiting), 1)
        for n, (topic, partition, first, stop) in enumerate(waiting[shift:] + waiting[:shift]):
            if left is not None:
                # What is left is shared among the partitions still to come.
                stop = min(stop, first + -(-left // (len(waiting) - n)))
                left -= stop - first
            if stop > first:
                end.setdefault(topic, {})[partition] = stop
        self.reached = end
        return end

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        if self.reached is None:
            # A restarted query first plans its last batch again, and goes on from there.
            self.reached = end
        self._refresh()
        found = []
        for topic, parts in end.items():
            for partition, stop in parts.items():
                at = start.get(topic, {}).get(partition, 0)
                inside = [r for r in self.ranges.get((topic, partition), []) if r[1] >= at and r[0] < stop]
                group: OffsetRange | None = None
                for first, last, file in inside:
                    first, last = max(first, at), min(last, stop - 1)
                    if group is None or first > group.last:
                        group = OffsetRange(topic, int(partition), first, last, [file])
                        found.append(group)
                    else:
                        group.last = max(group.last, last)
                        group.files.append(file)
        return found

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        place = ((pc.field("topic") == partition.topic) & (pc.field("partition") == partition.partition)
                 & (pc.field("offset") >= partition.first) & (pc.field("offset") <= partition.last))
        opened = [_opened(f) for f in partition.files]
        files = ds.dataset([path for _, path in opened], filesystem=opened[0][0], format="parquet")
        rows = files.to_table(columns=_ARROW.names, filter=place).sort_by("offset")
        columns = [rows[f.name].cast(f.type, safe=False) for f in _ARROW]
        yield from pa.table(columns, schema=_ARROW).to_batches(max_chunksize=10_000)
