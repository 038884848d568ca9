"""Current rows per key, kept as what each batch changed.

A running query often changes few of its rows.  Each batch adds a version with only the
rows that differ from what the table holds for their key.  From time to time a version with
all rows is added, so readers never have to go further back than that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from torbido.operators.matching import matching
from torbido.sources.versions import newest_version, publish, read_versions
from torbido.workspace import materialize

#: Batches after which a version with all rows is added.
FULL_EVERY = 50

Pick = Callable[[DataFrame], DataFrame]


def _current(spark: SparkSession, root: str, before: int | None = None, pick: Pick | None = None) -> DataFrame | None:
    """``(key, row)`` as the table stood after its newest batch (lower than ``before``), or None."""
    full = newest_version(spark, f"{root}/full", before)
    changes = read_versions(spark, f"{root}/changes", -1 if full is None else full, before)
    if full is not None:
        every = read_versions(spark, f"{root}/full", full - 1, full + 1)
        changes = every if changes is None else every.unionByName(changes)
    if changes is None:
        return None
    if pick is not None:
        keys = materialize(pick(changes.select("key", "key.*", "row.*")).select("key"), "picked-keys")
        changes = matching(changes, keys, ["key"])
    return changes.groupBy("key").agg(F.max_by("row", "version").alias("row"))


def read_current(spark: SparkSession, root: str, before: int | None = None, pick: Pick | None = None) -> DataFrame | None:
    """The newest row of every key, or None if nothing was written yet.

    ``pick`` chooses among all stored rows, old ones included; only keys of which it takes any are returned.
    """
    found = _current(spark, root.rstrip("/"), before, pick)
    return None if found is None else found.select("key.*", "row.*")


def read_changes(spark: SparkSession, root: str, after: int = -1) -> DataFrame | None:
    """The rows that each batch changed, with its number as ``version``; of batches after ``after``."""
    found = read_versions(spark, f"{root.rstrip('/')}/changes", after)
    return None if found is None else found.select("version", "key.*", "row.*")


def publish_changes(rows: DataFrame, root: str, keys: Sequence[str], version: int | None = None,
                    full_every: int = FULL_EVERY) -> None:
    """Add those of ``rows`` that the table doesn't hold yet.  ``rows`` has one row per key.

    Repeating a version changes nothing, and readers see it whole or not at all.  Without a ``version``
    the rows become the next one.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    version = _next(spark, root) if version is None else version
    new = _keyed(rows, keys)
    held = _current(spark, root, version)
    if held is not None:
        new = (new.join(held.select("key", F.col("row").alias("held"), F.lit(True).alias("known")), "key", "left")
               .where(F.col("known").isNull() | ~F.col("row").eqNullSafe(F.col("held"))).select("key", "row"))
    _add(new, root, version, full_every)


def add_changes(rows: DataFrame, root: str, keys: Sequence[str], full_every: int = FULL_EVERY) -> None:
    """Add ``rows``, which are known to differ from what the table holds, as its next version."""
    root = root.rstrip("/")
    _add(_keyed(rows, keys), root, _next(rows.sparkSession, root), full_every)


def _next(spark: SparkSession, root: str) -> int:
    newest = newest_version(spark, f"{root}/changes")
    return 0 if newest is None else newest + 1


def _keyed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(F.struct(*keys).alias("key"), F.struct(*[c for c in rows.columns if c not in keys]).alias("row"))


def _add(new: DataFrame, root: str, version: int, full_every: int) -> None:
    spark = new.sparkSession
    publish(new, f"{root}/changes", version)
    if version % full_every == full_every - 1:
        publish(_current(spark, root, version + 1), f"{root}/full", version)


def start_changes(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str], transform=None,
                  trigger: str | None = "3 seconds", console: bool = False) -> StreamingQuery:
    """Start an aggregating query that writes only what each trigger changed.

    Spark hands over the keys that got new input; of these, rows whose values changed are
    written.  ``transform`` is applied to each batch.  :func:`read_current` reads the whole result and
    :func:`read_changes` what to send on; with ``console`` the changes are printed as well.
    Without a ``trigger`` the query ends when it has read what is available.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_changes(transform(batch) if transform else batch, root, keys, batch_id)
        if console:
            read_changes(batch.sparkSession, root, batch_id - 1).drop("version").show(truncate=False)

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()
