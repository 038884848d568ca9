"""Preparing observations: the training job's path from readings to wide rows.

    readings -> keep sensors -> sample -> drop empty -> number per sensor
             -> pivot to wide rows -> keep repeated rows -> profile

Rows are aligned by position (the k-th reading of every sensor forms row k),
not by time; ``cycle_observations`` in :mod:`torbido.plans.cycles` aligns by
time instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.catalog import SensorCatalog, load_catalog
from torbido.operators import prepare as P
from torbido.schema import ROLES
from torbido.sources import tables
from torbido.workspace import new_run_dir


@dataclass(frozen=True)
class PrepareConfig:
    """What the preparation keeps.

    sensors: sensors to align, in output order; ``None`` means the whole catalogue.
    sample_fraction, seed: optional Bernoulli sample of readings before numbering.
    rows: ``"repeated"`` keeps wide rows seen at least twice (with count ``n``),
        ``"distinct"`` keeps each distinct row once, ``"all"`` keeps every row.
    keys: optional grouping columns such as the machine, aligned separately.
    """

    sensors: tuple[str, ...] | None = None
    sample_fraction: float = 1.0
    seed: int = 42
    rows: str = "repeated"
    keys: tuple[str, ...] = ()

    def __post_init__(self):
        if self.rows not in ("repeated", "distinct", "all"):
            raise ValueError(f"rows must be repeated, distinct or all, not {self.rows!r}")


_CATALOGS: dict[tuple[str, str], SensorCatalog] = {}


def catalog_of(spark: SparkSession, tables_dir: str) -> SensorCatalog:
    """The store's sensor catalogue, read once per Spark application and store."""
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _CATALOGS:
        _CATALOGS[key] = load_catalog(tables.sensor_catalog(spark, tables_dir))
    return _CATALOGS[key]


def align(readings: DataFrame, catalog: SensorCatalog, sensors: list[str], keys=()) -> DataFrame:
    """Wide rows per (keys, ordinal) for ``sensors``; every row kept."""
    numbered = P.with_ordinal(P.keep_sensors(readings, sensors), keys=keys)
    return P.to_wide(numbered, sensors, catalog.aliases, keys=keys)


def prepare(readings: DataFrame, catalog: SensorCatalog, config: PrepareConfig = PrepareConfig()) -> DataFrame:
    """Wide observations ready for feature building (see :class:`PrepareConfig`)."""
    sensors = list(config.sensors) if config.sensors is not None else catalog.names
    kept = P.keep_sensors(readings, sensors)
    kept = P.sample_rows(kept, config.sample_fraction, config.seed)
    kept = P.drop_empty(kept)
    wide = align(kept, catalog, sensors, keys=config.keys)
    columns = [*config.keys, *[catalog.alias(s) for s in sensors]]
    if config.rows == "all":
        return wide
    if config.rows == "distinct":
        return P.distinct_rows(wide, columns)
    return P.repeated_rows(wide, columns)


def filtered_with_label(catalog: SensorCatalog) -> list[str]:
    """The filtered scenario's sensors: the filtered features in order, then the label."""
    return [*catalog.filtered, catalog.label]


# ---------------------------------------------------------------- jobs


def sensor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the filtered features and the label, exact names only."""
    catalog = catalog_of(spark, tables_dir)
    return P.keep_sensors(tables.readings(spark, tables_dir), filtered_with_label(catalog))


def sample_readings(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded tenth of the readings, each row drawn independently."""
    return P.sample_rows(tables.readings(spark, tables_dir), fraction, seed)


def drop_empty_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with at least one non-empty field."""
    return P.drop_empty(tables.readings(spark, tables_dir))


def _ordinal(spark: SparkSession, tables_dir: str, keys: tuple[str, ...]) -> DataFrame:
    r = tables.readings(spark, tables_dir).where(F.col(ROLES.sensor).isNotNull())
    numbered = P.with_ordinal(r, keys=keys)
    return numbered.select(*keys, ROLES.id, ROLES.sensor, ROLES.time, ROLES.value, "ordinal")


def sensor_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's position in its sensor's time-ordered series, all machines together."""
    return _ordinal(spark, tables_dir, ()).select(ROLES.id, ROLES.sensor, ROLES.time, ROLES.value, "ordinal")


def sensor_ordinal_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's position in its machine's and sensor's time-ordered series."""
    return _ordinal(spark, tables_dir, (ROLES.machine,)).select(
        ROLES.id, ROLES.machine, ROLES.sensor, ROLES.time, ROLES.value, "ordinal"
    )


def wide_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional wide rows over all machines, one column per catalogue sensor."""
    catalog = catalog_of(spark, tables_dir)
    return align(tables.readings(spark, tables_dir), catalog, catalog.names)


def wide_observations_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional wide rows per machine, one column per catalogue sensor."""
    catalog = catalog_of(spark, tables_dir)
    return align(tables.readings(spark, tables_dir), catalog, catalog.names, keys=(ROLES.machine,))


def repeated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine wide rows that occur more than once, with their count."""
    catalog = catalog_of(spark, tables_dir)
    wide = wide_observations_by_machine(spark, tables_dir)
    return P.repeated_rows(wide, [ROLES.machine, *[catalog.alias(s) for s in catalog.names]])


def distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct all-machine wide row once, with how many rows hold it."""
    catalog = catalog_of(spark, tables_dir)
    wide = wide_observations(spark, tables_dir)
    return P.distinct_rows(wide, [catalog.alias(s) for s in catalog.names])


def prepare_profiled(spark: SparkSession, tables_dir: str, sensors: list[str],
                     out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Repeated wide rows of ``sensors`` and the profile of their columns, as written under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "observations")
    observations, profile = f"{out_dir}/observations", f"{out_dir}/profile"
    prepare(tables.readings(spark, tables_dir), catalog_of(spark, tables_dir),
            PrepareConfig(sensors=tuple(sensors))).write.parquet(observations)
    written = spark.read.parquet(observations)
    P.profile(written, written.columns).coalesce(1).write.parquet(profile)
    return written, spark.read.parquet(profile)


def prepare_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard preparation: all catalogue sensors, repeated wide rows only, profiled as they are written."""
    return prepare_profiled(spark, tables_dir, catalog_of(spark, tables_dir).names)[0]


def prepare_observations_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filtered preparation: five feature sensors and the label, repeated rows only, profiled as they are written."""
    return prepare_profiled(spark, tables_dir, filtered_with_label(catalog_of(spark, tables_dir)))[0]


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every column of the filtered repeated observations, count included."""
    return prepare_profiled(spark, tables_dir, filtered_with_label(catalog_of(spark, tables_dir)))[1]
