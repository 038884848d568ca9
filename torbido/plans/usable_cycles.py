"""Jobs on measurement cycles whose values can be trusted.

A value is valid if it lies within its sensor's catalogue limits, ends included;
missing values and NaN are not.  A sensor without a limit is open on that side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torbido.catalog import SensorCatalog
from torbido.functions.timeparts import utc_week
from torbido.functions.values import is_number
from torbido.models import elastic_net as EN
from torbido.models import moments as MOM
from torbido.models import registry as R
from torbido.models.features import fit_standardizer, standardized
from torbido.models.neural import NetworkConfig
from torbido.operators.current import latest_versions, machine_readings
from torbido.operators.prepare import sample_rows
from torbido.plans.cycles import M, _complete, cycle_observations, cycles
from torbido.plans.modelling import TrainConfig, train_linear, train_network_model
from torbido.plans.preparation import catalog_of
from torbido.plans.scoring import FILTERED_LINEAR, prediction_column
from torbido.plans.streams import ingest_csv_exports
from torbido.sources import tables
from torbido.workspace import materialize

FEED, POLYMER, SCREW, MOISTURE = ("PV05_PortataFango", "PV06_PortataPolimero", "PV02_VelocitàCoclea",
                                  "PV17_UmiditàPanello")

#: Levels that a setting's catalogue range is divided into, from 0 to this.
TOP_LEVEL = 4

#: Share of the label's variation below which two fits are equally good.
SAME_FIT = 1e-9


def valid(catalog: SensorCatalog, names: list[str]) -> Column:
    """True if all the named sensors of a cycle have valid values."""
    limits = {s.name: (s.low, s.high) for s in catalog.sensors}
    checks = []
    for name in names:
        low, high = (F.lit(x) for x in limits[name])
        value = F.col(catalog.alias(name))
        checks.append(is_number(catalog.alias(name)) & F.coalesce(value >= low, low.isNull())
                      & F.coalesce(value <= high, high.isNull()))
    return F.forall(F.array(*checks), lambda ok: F.coalesce(ok, F.lit(False)))


def _valid_cycles(spark: SparkSession, tables_dir: str, catalog: SensorCatalog, names: list[str]) -> DataFrame:
    cyc = materialize(cycle_observations(spark, tables_dir), "cycles")
    return cyc.where(valid(catalog, names))


def complete_turbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's turbidity history without holes: valid measurements as they are, and the
    current filtered linear model's prediction where the turbidity sensor failed."""
    catalog = catalog_of(spark, tables_dir)
    model = R.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    measured, predictable = valid(catalog, [catalog.label]), valid(catalog, catalog.filtered)
    return cycle_observations(spark, tables_dir).select(
        M, "cycle_start",
        F.when(measured, F.col(catalog.alias(catalog.label))).when(predictable, prediction_column(model)).alias("turbidity"),
        F.when(measured, "measured").when(predictable, "predicted").otherwise("missing").alias("source"))


def setting_level(catalog: SensorCatalog, name: str) -> Column:
    """The level of a sensor's value in its catalogue range, from 0 to TOP_LEVEL; null if it isn't valid."""
    low, high = next((s.low, s.high) for s in catalog.sensors if s.name == name)
    level = F.floor((F.col(catalog.alias(name)) - low) / (high - low) * TOP_LEVEL + 0.5).cast("int")
    return F.when(valid(catalog, [name]), level)


def operating_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean water turbidity and cake moisture at each level of sludge feed, polymer dose and screw
    speed, and the place of each setting among those with the same feed (1: clearest water)."""
    catalog = catalog_of(spark, tables_dir)
    used = cycle_observations(spark, tables_dir).where(
        valid(catalog, [catalog.label, MOISTURE, FEED, POLYMER, SCREW]))
    settings = used.groupBy(setting_level(catalog, FEED).alias("feed_level"),
                            setting_level(catalog, POLYMER).alias("polymer_level"),
                            setting_level(catalog, SCREW).alias("screw_level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(catalog.alias(catalog.label)).alias("mean_turbidity"),
        F.avg(catalog.alias(MOISTURE)).alias("mean_moisture"))
    # At most (TOP_LEVEL + 1)^2 settings share a feed level.
    same_feed = Window.partitionBy("feed_level").orderBy(F.round("mean_turbidity", 6))
    return settings.withColumn("place", F.rank().over(same_feed))


def scaled_moments(rows: DataFrame, catalog: SensorCatalog, features: list[str],
                   group: str | None = None) -> tuple[dict, list[float], list[float]]:
    """Moments of standardised features and the centred label, by ``group``; and the means and deviations used.

    The label's mean comes last.
    """
    d = len(features)
    values = F.array(*[F.col(catalog.alias(s)).cast("double") for s in [*features, catalog.label]])
    packed = rows.select(values.alias("values"), *([group] if group else []))
    means, stds = fit_standardizer(packed, "values", d + 1)
    centred = packed.withColumns({"features": standardized(F.col("values"), means, stds),
                                  "label": F.col("values")[d] - F.lit(means[d])})
    return MOM.gather(centred, "features", "label", d, group_col=group), means, stds


def forward_selection(m: MOM.Moments, steps: int) -> list[tuple[int, float]]:
    """Features in the order in which they help a least-squares fit most, with the r2 after each.

    Ends early if no feature helps.  Of equally good features the first is taken.
    """
    sd = np.sqrt(np.clip(np.diag(m.comoment), 0, None))
    if sd[-1] == 0:
        return []
    corr = m.comoment / np.outer(*[np.where(sd > 0, sd, 1.0)] * 2)
    chosen: list[tuple[int, float]] = []
    while len(chosen) < steps:
        before = [j for j, _ in chosen]
        r2 = {}
        for j in range(m.d):
            if j not in before and sd[j] > 0:
                at = [*before, j]
                r = corr[at, -1]
                r2[j] = float(r @ np.linalg.pinv(corr[np.ix_(at, at)], rcond=1e-10, hermitian=True) @ r)
        best = max(r2.values(), default=0.0)
        if best - (chosen[-1][1] if chosen else 0.0) <= SAME_FIT:
            break
        first = next(j for j, x in r2.items() if best - x < SAME_FIT)
        chosen.append((first, min(r2[first], 1.0)))
    return chosen


def select_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensors that together predict turbidity best, chosen one by one, to check the filtered list.

    The cycles are summed once; every candidate set is then fitted from those sums.
    """
    catalog = catalog_of(spark, tables_dir)
    names = catalog.non_label_by_name
    found = scaled_moments(_valid_cycles(spark, tables_dir, catalog, catalog.names), catalog, names)[0] if names else {}
    steps = forward_selection(found.get(None, MOM.empty(len(names))), len(catalog.filtered))
    return spark.createDataFrame(
        [(i, names[j], r2, names[j] in catalog.filtered) for i, (j, r2) in enumerate(steps, 1)],
        "step int, nome_parametro string, r2 double, in_filtered boolean")


def walk_forward(weeks: dict, reg_param: float = 0.1) -> list[tuple]:
    """Test each week's rows on models of all earlier weeks and of the first week alone.

    ``weeks`` has the moments of each week.  Returns (week, n_train, n_test, rmse, rmse_first).
    """
    rows, past, first = [], None, None
    for week in sorted(weeks):
        now = weeks[week]
        if past is None:
            past, first = now, EN.fit(now, reg_param, 0.0)
            continue
        errors = [float(np.sqrt(EN.sse(now, fit) / now.n)) for fit in (EN.fit(past, reg_param, 0.0), first)]
        rows.append((week, int(past.n), int(now.n), *errors))
        past = past + now
    return rows


def weekly_cycles(spark: SparkSession, tables_dir: str, catalog: SensorCatalog) -> DataFrame:
    """Cycles with valid filtered sensors and label, and the Monday (UTC) of their ``week``."""
    return _valid_cycles(spark, tables_dir, catalog, [*catalog.filtered, catalog.label]).withColumn(
        "week", utc_week("cycle_start"))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly error of the filtered ridge model as in production: retrained every week on all weeks
    before, and for comparison never retrained after the first.  Weeks start on Monday (UTC)."""
    catalog = catalog_of(spark, tables_dir)
    weeks, _, _ = scaled_moments(weekly_cycles(spark, tables_dir, catalog), catalog, catalog.filtered, "week")
    return spark.createDataFrame(walk_forward(weeks),
                                 "week date, n_train bigint, n_test bigint, rmse double, rmse_first double")


def train_neural_standard(spark: SparkSession, tables_dir: str, config: NetworkConfig | None = None,
                          model_name: str | None = "standard_network_trained", model_dir: str | None = None) -> DataFrame:
    """Train the turbidity network on every other sensor over valid cycles; per-epoch errors and
    the saved network's test errors, one row per epoch."""
    config = config or NetworkConfig()
    catalog = catalog_of(spark, tables_dir)
    used = _valid_cycles(spark, tables_dir, catalog, catalog.names)
    return train_network_model(spark, used, catalog, catalog.non_label_by_name, config, model_name, model_dir,
                               key_cols=[M, "cycle_start"])


def train_from_exports(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None,
                       fraction: float = 1.0) -> DataFrame:
    """Tune, save and test the linear turbidity model on every other sensor, straight from raw CSV exports.

    Lines that don't fit are set aside with a reason.  ``fraction`` of the readings is used.
    """
    config = config or TrainConfig(scenario="standard", model_name="standard_linear_exports")
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    catalog = catalog_of(spark, tables_dir)
    readings = ingest_csv_exports(spark, tables_dir)
    if fraction < 1.0:
        readings = sample_rows(readings, fraction, config.seed)
    counted = _complete(cycles(machine_readings(latest_versions(readings)), catalog),
                        [catalog.alias(s) for s in catalog.names])
    return train_linear(spark, counted, catalog, catalog.non_label_by_name, config, key_cols=[M, "cycle_start"]).metrics
