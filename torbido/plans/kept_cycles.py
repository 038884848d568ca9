"""A stored table of measurement cycles that follows deliveries of new and corrected readings.

A delivery changes only cycles near the readings that it adds, corrects or moves.  Cycles lie more than
CYCLE_GAP_S apart, so those out of reach of every changed reading stay as they are, and the others are
grouped anew from their own readings.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torbido.catalog import SensorCatalog
from torbido.functions.timeparts import plus_seconds, utc_week
from torbido.operators.current import machine_readings, merge_into_table, read_current_table, updated_versions
from torbido.operators.matching import possible_matches
from torbido.plans.cycles import CYCLE_GAP_S, I, M, S, TM, V, cycles
from torbido.plans.preparation import catalog_of
from torbido.sources import tables
from torbido.sources.versions import newest_version
from torbido.streaming.changes import add_changes, read_changes, read_current
from torbido.workspace import materialize, new_run_dir

KEY = [M, "cycle_start"]


def _minute(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(60_000_000))


def _by_minute(ranges: DataFrame, first: Column, last: Column) -> DataFrame:
    """``ranges`` once for each ``minute`` that they touch."""
    return ranges.withColumn("minute", F.explode(F.sequence(_minute(first), _minute(last))))


def _within(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``points`` whose time lies in a range ``[first, last]`` of their machine."""
    ranges = _by_minute(ranges, F.col("first"), F.col("last"))
    points = possible_matches(points.withColumn("minute", _minute(F.col(TM))), ranges, [M, "minute"])
    spans = ranges.select(F.col(M).alias("of"), F.col("minute").alias("in"), "first", "last")
    return points.join(spans, (F.col(M) == F.col("of")) & (F.col("minute") == F.col("in"))
                       & F.col(TM).between(F.col("first"), F.col("last")), "left_semi").drop("minute")


def _near(stored: DataFrame, moments: DataFrame) -> DataFrame:
    """Every row of ``stored`` cycles that a reading at one of ``moments`` belongs to or would join, and a few others."""
    reach = plus_seconds("cycle_start", -CYCLE_GAP_S), plus_seconds("cycle_end", CYCLE_GAP_S)
    return possible_matches(_by_minute(stored, *reach), moments.select(M, _minute(F.col(TM)).alias("minute")), [M, "minute"])


def deliver(readings: DataFrame, catalog: SensorCatalog, table_root: str) -> None:
    """Bring the cycles kept under ``table_root`` up to date with a delivery of readings.

    One version is added, with only the cycles that changed; readers (:func:`read_cycles`) see it whole or not
    at all.  A delivery that comes again changes nothing, also if it was interrupted the first time: cycles are
    written before the readings they were made from count as received.  Stored readings and cycles are
    scanned for what the delivery touches, and only that is shuffled.
    """
    spark = readings.sparkSession
    received, kept = os.path.join(table_root, "readings"), os.path.join(table_root, "cycles")
    updated = materialize(updated_versions(readings, received), "updated-readings")

    def placed(rows: DataFrame) -> DataFrame:
        return machine_readings(rows).where(F.col(S).isin(catalog.names) & F.col(TM).isNotNull()).select(I, M, S, TM, V)

    def place(version: str) -> Column:
        """What counts of a version in a cycle; null if it has no place in one."""
        machine, sensor, time, value = (F.col(f"{version}.{c}") for c in (M, S, TM, V))
        return F.when(machine.isNotNull() & sensor.isin(catalog.names) & time.isNotNull(), F.struct(
            F.lower(machine).alias(M), sensor.alias(S), time.alias(TM), value.alias(V)))

    changed = updated.select(I, place("now").alias("to"), place("before").alias("from"), F.col("before").isNotNull().alias("known")
                             ).where(~F.col("to").eqNullSafe(F.col("from")))
    members = changed.where("to is not null").select(I, "to.*")
    moments = members.select(M, TM).unionByName(changed.where("from is not null").select(f"from.{M}", f"from.{TM}"))

    # Stored cycles that aren't touched may be among these: grouped anew, they come out as they were.
    before = read_current(spark, kept, pick=lambda stored: _near(stored.where("cycle_end is not null"), moments))
    if before is not None:
        before = materialize(before.where("change <> 'removed'").drop("change"), "cycles-in-reach")
        if newest_version(spark, f"{received}/merges") is not None:
            ranges = before.select(M, F.col("cycle_start").alias("first"), F.col("cycle_end").alias("last"))
            others = read_current_table(spark, received, pick=lambda r: _within(machine_readings(r), ranges))
            others = others.join(changed.where("known").select(I), I, "left_anti")
            members = members.unionByName(_within(placed(others), ranges))
    after = cycles(members, catalog, with_end=True)
    add_changes(_differences(after.limit(0) if before is None else before, after), kept, KEY)
    merge_into_table(updated.select(I, "now.*"), received, unique=True)


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cycles that differ, as they are after the delivery, with the kind of ``change``.

    A cycle of which only the end moved, which readers don't see, is marked as ``extent``.
    """
    shown = [c for c in after.columns if c not in (*KEY, "cycle_end")]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEY, F.struct("cycle_end", F.struct(*shown).alias("shown")).alias(name))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.shown").eqNullSafe(F.col("new.shown")), "extent").otherwise("changed"))
    return (packed(before, "old").join(packed(after, "new"), KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*KEY, "new.cycle_end", "new.shown.*", change.alias("change")))


def read_cycles(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored cycles, as :func:`torbido.plans.cycles.cycles` gives them for all readings received."""
    kept = read_current(spark, os.path.join(table_root, "cycles"))
    if kept is None:
        raise LookupError(f"nothing was delivered to {table_root}")
    return kept.where("change <> 'removed'").drop("change", "cycle_end")


def maintain_cycles(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Keep a table of cycles up to date with weekly deliveries of readings; what each delivery changed.

    Readings come by the week of their last update, undated ones first.  ``table_root`` must be a new folder.
    """
    catalog, root = catalog_of(spark, tables_dir), table_root or new_run_dir(spark, "kept-cycles")
    readings, updated = tables.readings(spark, tables_dir), F.col("updatedAt")
    weeks = readings.groupBy(utc_week(updated).alias("week")).count().orderBy(F.asc_nulls_first("week")).collect()
    for week, _ in weeks:
        if week is None:
            part = readings.where(updated.isNull())
        else:
            monday = dt.datetime(week.year, week.month, week.day, tzinfo=dt.timezone.utc)
            part = readings.where((updated >= F.lit(monday)) & (updated < F.lit(monday + dt.timedelta(days=7))))
        deliver(part, catalog, root)

    deliveries = spark.createDataFrame([(i, week, n) for i, (week, n) in enumerate(weeks)],
                                       "version long, week date, readings bigint")
    changes = read_changes(spark, os.path.join(root, "cycles")) if weeks else None
    kinds = ("added", "removed", "changed")
    if changes is None:
        return deliveries.select("week", "readings", *[F.lit(0).cast("long").alias(c) for c in (*kinds, "total")])
    counted = changes.groupBy("version").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    # One row per delivery.
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return (deliveries.join(counted, "version", "left").fillna(0, list(kinds))
            .withColumn("total", F.sum(F.col("added") - F.col("removed")).over(so_far)).drop("version"))
