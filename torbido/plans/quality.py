"""Data-quality and monitoring jobs over the current readings.

Most jobs start from the current state (latest version per reading id) with
machine ids lower-cased, and count only exact catalogue sensor names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torbido.catalog import SensorCatalog
from torbido.functions.names import name_key, name_key_text
from torbido.functions.timeparts import plus_seconds, seconds_between, utc_day, utc_hour
from torbido.functions.values import is_number
from torbido.operators.current import latest_versions, machine_readings, merge_into_table, read_current_table
from torbido.operators.ordering import gap_sessions, sequence_number, trailing_blocks, with_previous
from torbido.plans.preparation import catalog_of
from torbido.schema import ROLES
from torbido.sources import tables
from torbido.workspace import new_run_dir

M, S, T, V, I = ROLES.machine, ROLES.sensor, ROLES.time, ROLES.value, ROLES.id

ENERGY_SENSOR = "PV29_EnergiaCumulata"
RUNNING_SENSOR = "PV38_StatoMarcia"
VIBRATION_SENSOR = "PV07_VibrazioneCuscinetti"


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(tables.readings(spark, tables_dir))


def _current_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return machine_readings(current_readings(spark, tables_dir))


def _catalogued(df: DataFrame, catalog: SensorCatalog) -> DataFrame:
    return df.where(F.col(S).isin(catalog.names))


def upsert_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the reading export into a current-state table and return that table.

    The table starts with the rows stored first (by creation time, undated ones
    included); the later half is merged into it by id, as a second export would be.
    """
    readings = tables.readings(spark, tables_dir)
    middle = readings.agg(F.percentile_approx("createdAt", 0.5)).first()[0]
    later = F.coalesce(F.col("createdAt") > F.lit(middle), F.lit(False))
    table = os.path.join(new_run_dir(spark, "current-readings"), "table")
    for export in readings.where(~later), readings.where(later):
        merge_into_table(export, table)
    return read_current_table(spark, table)


def normalise_sensor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sensor-name spelling, its catalogue sensor (if any) and row count.

    Names are counted first, so the Unicode key is computed once per distinct
    spelling, not once per reading.
    """
    catalog = catalog_of(spark, tables_dir)
    keys = {}
    for name in catalog.names:
        keys[name_key_text(name)] = name
    lookup = F.create_map(*[x for k, v in sorted(keys.items()) for x in (F.lit(k), F.lit(v))])
    names = tables.readings(spark, tables_dir).where(F.col(S).isNotNull()).groupBy(S).agg(
        F.count(F.lit(1)).alias("readings"))
    return names.select(
        F.col(S).alias("raw_name"),
        F.element_at(lookup, name_key(F.col(S))).alias("canonical"),
        F.col("readings").cast("long").alias("readings"),
    )


def sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, missing and invalid values and value statistics per catalogue sensor."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(current_readings(spark, tables_dir), catalog)
    good = F.when(is_number(V), F.col(V))
    stats = cur.groupBy(S).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(V).isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan(V), 1)).alias("nan_values"),
        F.avg(good).alias("mean"), F.stddev_samp(good).alias("stddev"),
        F.min(good).alias("min"), F.max(good).alias("max"),
    )
    sensors = tables.sensor_catalog(spark, tables_dir).select(S).where(F.col(S).isNotNull()).distinct()
    out = sensors.join(stats, on=S, how="left")
    return out.select(
        S, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "null_values", "nan_values")],
        "mean", "stddev", "min", "max",
    )


def sensor_coverage_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and covered time span of every (machine, catalogue sensor) pair.

    One aggregation per machine with a few conditional aggregates per sensor,
    then one generated row per sensor: no join of machines with sensors.
    """
    catalog = catalog_of(spark, tables_dir)
    cur = _current_by_machine(spark, tables_dir)
    aggs = []
    for i, s in enumerate(catalog.names):
        hit = F.col(S) == F.lit(s)
        aggs += [
            F.count(F.when(hit, 1)).alias(f"n{i}"),
            F.min(F.when(hit, F.col(T))).alias(f"a{i}"),
            F.max(F.when(hit, F.col(T))).alias(f"b{i}"),
        ]
    per_machine = cur.groupBy(M).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias(S), F.col(f"n{i}").cast("long").alias("readings"),
                 F.col(f"a{i}").alias("first_time"), F.col(f"b{i}").alias("last_time"))
        for i, s in enumerate(catalog.names)
    ])
    return per_machine.select(M, F.inline(rows))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once: row count and number of distinct versions."""
    r = tables.readings(spark, tables_dir).where(F.col(I).isNotNull())
    versions = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(I).agg(F.sum("_copies").cast("long").alias("rows"),
                                     F.count(F.lit(1)).cast("long").alias("versions"))
    return per_id.where(F.col("rows") >= 2)


def late_readings(spark: SparkSession, tables_dir: str, late_after_s: float = 300.0) -> DataFrame:
    """Per machine and UTC day: readings, how many were stored late, worst delay."""
    cur = _current_by_machine(spark, tables_dir).where(F.col(T).isNotNull() & F.col(ROLES.created).isNotNull())
    delay = seconds_between(ROLES.created, T)
    return cur.groupBy(M, utc_day(T).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count(F.when(delay > F.lit(late_after_s), 1)).cast("long").alias("late"),
        F.max(delay).alias("max_delay_s"),
    )


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_s: float = 3600.0) -> DataFrame:
    """Silences longer than an hour in each machine's series of each sensor."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(_current_by_machine(spark, tables_dir), catalog).where(F.col(T).isNotNull())
    times = cur.select(M, S, T).distinct()
    prev = with_previous(times, [M, S], [T], [T], prefix="prev_")
    gap = seconds_between(T, f"prev_{T}")
    gaps = prev.where(F.col(f"prev_{T}").isNotNull() & (gap > F.lit(min_gap_s)))
    return gaps.select(M, S, F.col(f"prev_{T}").alias("gap_start"), F.col(T).alias("gap_end"), gap.alias("gap_s"))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings outside their sensor's catalogue range, or NaN."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(_current_by_machine(spark, tables_dir), catalog)
    ranges = tables.sensor_catalog(spark, tables_dir).select(S, "low", "high")
    # The catalogue was size-checked when loaded, so it is safe to broadcast.
    joined = cur.join(F.broadcast(ranges), on=S, how="inner")
    bad = F.isnan(V) | (F.col(V) < F.col("low")) | (F.col(V) > F.col("high"))
    return joined.where(F.col(V).isNotNull() & bad).select(I, M, S, T, V, "low", "high")


def hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, sensor and UTC hour: rows, valid values and their mean, min, max."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(_current_by_machine(spark, tables_dir), catalog).where(F.col(T).isNotNull())
    good = F.when(is_number(V), F.col(V))
    return cur.groupBy(M, S, utc_hour(T).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(good).cast("long").alias("n"),
        F.avg(good).alias("mean"), F.min(good).alias("min"), F.max(good).alias("max"),
    )


def energy_use_daily(spark: SparkSession, tables_dir: str, max_step_kwh: float = 100.0) -> DataFrame:
    """Daily energy per machine from consecutive readings of the cumulative counter.

    Steps that are not positive or exceed ``max_step_kwh`` are counter glitches
    (resets, spikes) and are ignored; a step belongs to the later reading's day.
    """
    cur = _current_by_machine(spark, tables_dir).where(
        (F.col(S) == F.lit(ENERGY_SENSOR)) & F.col(T).isNotNull() & is_number(V))
    prev = with_previous(cur.select(M, T, I, V), [M], [T, I], [V], prefix="prev_")
    step = F.col(V) - F.col(f"prev_{V}")
    counted = F.when(F.col(f"prev_{V}").isNotNull() & (step > 0) & (step <= F.lit(max_step_kwh)), step)
    return prev.groupBy(M, utc_day(T).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.coalesce(F.sum(counted), F.lit(0.0)).alias("energy_kwh"),
    )


def _sessions(df: DataFrame, gap_s: float) -> DataFrame:
    tagged = gap_sessions(df, [M], T, gap_s, out="session_start")
    return tagged.groupBy(M, "session_start").agg(
        plus_seconds(F.max(T), gap_s).alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("readings"),
    )


def machine_run_sessions(spark: SparkSession, tables_dir: str, gap_s: float = 600.0) -> DataFrame:
    """Running periods per machine from its running-state sensor reading 1."""
    cur = _current_by_machine(spark, tables_dir).where(
        (F.col(S) == F.lit(RUNNING_SENSOR)) & F.col(T).isNotNull() & (F.col(V) == F.lit(1.0)))
    return _sessions(cur.select(M, T), gap_s)


def rolling_vibration(spark: SparkSession, tables_dir: str, window_rows: int = 10) -> DataFrame:
    """Mean of each vibration reading and up to nine before it, per machine.

    Readings are numbered per machine, then cut into fixed-size blocks that
    carry the previous block's last rows, so no task holds a whole machine.
    """
    cur = _current_by_machine(spark, tables_dir).where(
        (F.col(S) == F.lit(VIBRATION_SENSOR)) & F.col(T).isNotNull() & is_number(V)).select(I, M, T, V)
    numbered = sequence_number(cur, [M], T, tiebreak=[I], out="_seq")
    blocks = trailing_blocks(numbered, [M], "_seq", lookback=window_rows - 1)
    w = Window.partitionBy(M, "_block").orderBy("_seq").rowsBetween(-(window_rows - 1), 0)
    smoothed = blocks.withColumn("rolling_mean", F.avg(V).over(w))
    return smoothed.where(~F.col("_halo")).select(I, M, T, V, "rolling_mean")


def zscore_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Readings more than four population deviations from their machine's and
    sensor's mean.  Statistics are aggregated (pre-aggregated per task) and
    joined back; the per-(machine, sensor) table is small enough for adaptive
    execution to broadcast it."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(_current_by_machine(spark, tables_dir), catalog).where(is_number(V))
    stats = cur.groupBy(M, S).agg(F.avg(V).alias("_mean"), F.stddev_pop(V).alias("_sd"))
    z = (F.col(V) - F.col("_mean")) / F.col("_sd")
    joined = cur.join(stats, on=[M, S]).where(F.col("_sd") > 0)
    return joined.select(I, M, S, T, V, z.alias("z")).where(F.abs(F.col("z")) > F.lit(threshold))


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per catalogue sensor from mergeable sketches
    (rank error about 1/accuracy); counts are exact."""
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(current_readings(spark, tables_dir), catalog).where(is_number(V))
    q = F.percentile_approx(V, [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy(S).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return agg.select(S, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_machines_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct machines per UTC day from HyperLogLog++ sketches."""
    r = tables.readings(spark, tables_dir).where(F.col(M).isNotNull() & F.col(T).isNotNull())
    return r.groupBy(utc_day(T).alias("day")).agg(
        F.approx_count_distinct(F.lower(F.col(M)), rsd).cast("long").alias("machines"))


# Scale errors a sensor's transmitter can introduce: sign flip, x10 and x100.
SPIKE_FACTORS = (-1.0, 10.0, 100.0)


def spike_readings(spark: SparkSession, tables_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Current readings that look like scale errors of the previous reading.

    Per machine and catalogue sensor, in time order (then id), a reading is a
    spike when its value is about -1, 10 or 100 times the previous valid
    reading's value (within ``tolerance`` relative error), unless it only returns to
    the value before that, as after a spike; the previous value
    is taken from the bucketed previous-row operator, so a machine's series is
    never gathered into one task.
    """
    catalog = catalog_of(spark, tables_dir)
    cur = _catalogued(_current_by_machine(spark, tables_dir), catalog).where(
        F.col(T).isNotNull() & is_number(V)).select(I, M, S, T, V)
    prev = with_previous(cur, [M, S], [T, I], [V], prefix="prev_")
    p = F.col(f"prev_{V}")
    ratio = F.try_divide(F.col(V), p)
    factor = None
    for f in SPIKE_FACTORS:
        hit = F.abs(ratio - F.lit(f)) <= F.lit(abs(f) * tolerance)
        factor = F.when(hit, F.lit(f)) if factor is None else factor.when(hit, F.lit(f))
    before = F.col(f"prev_prev_{V}")
    recovered = F.coalesce(F.abs(F.try_divide(F.col(V), before) - 1) <= tolerance, F.lit(False))
    prev = with_previous(prev, [M, S], [T, I], [f"prev_{V}"], prefix="prev_")
    out = prev.where(p.isNotNull() & (p != 0) & (F.col(V) != 0) & ~recovered).withColumn("factor", factor)
    return out.where(F.col("factor").isNotNull()).select(I, M, S, T, V, p.alias("previous"), "factor")
