"""Running streaming queries into tables, with checkpoints.

Aggregating queries keep their state in Spark's state store and write the
whole current result to a table after each micro-batch (complete mode through
``foreachBatch``); re-running a batch after a failure publishes the same
result once, and a restart resumes from the checkpoint's offsets and state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from torbido.sources.versions import publish, read_version
from torbido.streaming.changes import read_current

Transform = Callable[[DataFrame], DataFrame]


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_table(stream: DataFrame, out_path: str, checkpoint: str, transform: Transform | None = None,
                trigger: str | None = None, output_mode: str = "complete", name: str | None = None) -> StreamingQuery:
    """Start a query that writes its current result after each micro-batch.

    Batch N's result is published as version N of the table under ``out_path``
    (see :mod:`torbido.sources.versions`); :func:`read_latest` reads the newest.  ``trigger`` is ``None`` / ``"availableNow"`` to process what is
    available and stop, or an interval such as ``"3 seconds"`` to run until
    stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch) if transform else batch
        publish(result, out_path, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def read_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest result written by :func:`start_table`, or by :func:`torbido.streaming.changes.start_changes`."""
    current = read_current(spark, out_path)
    return read_version(spark, out_path) if current is None else current


def start_append(stream: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None,
                 partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append rows to a parquet table with Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(out_path)


def start_batches(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None],
                  trigger: str | None = None) -> StreamingQuery:
    """Call ``step`` with each micro-batch and its number; after a failure it gets the same batch again."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_through(query: StreamingQuery) -> None:
    """Let a query with an interval trigger process all that is available in batches of its own size, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def check_sensor_list(spark: SparkSession, checkpoint: str, sensors: list[str]) -> None:
    """Record the sensor list beside a checkpoint; refuse to resume with another.

    The state of a snapshot query has one slot per sensor, so a different list
    cannot resume from the same checkpoint.
    """
    marker = checkpoint.rstrip("/") + "_sensors"
    try:
        stored = [r["sensor"] for r in spark.read.json(marker).orderBy("pos").collect()]
    except AnalysisException:
        stored = None
    if stored is None:
        rows = [(i, s) for i, s in enumerate(sensors)]
        spark.createDataFrame(rows, "pos int, sensor string").coalesce(1).write.json(marker)
    elif stored != list(sensors):
        raise ValueError(f"checkpoint {checkpoint} was written for sensors {stored}, not {list(sensors)}")


def start_console(stream: DataFrame, trigger: str | None = "3 seconds", output_mode: str = "complete",
                  checkpoint: str | None = None, transform: Transform | None = None) -> StreamingQuery:
    """Print each micro-batch's result, e.g. a live snapshot and its prediction."""
    def show(batch: DataFrame, batch_id: int) -> None:
        (transform(batch) if transform else batch).show(truncate=False)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
