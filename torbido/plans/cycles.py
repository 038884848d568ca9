"""Time-aligned measurement cycles and the jobs built on them.

A machine reports every sensor about once per cycle.  Aligning by time (a new
cycle starts after a pause of more than a few seconds) keeps sensors of one
cycle together even when a reading is missing, unlike positional alignment.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torbido.catalog import SensorCatalog
from torbido.functions.names import column_alias
from torbido.functions.timeparts import utc_day
from torbido.models import elastic_net as EN
from torbido.models import registry as R
from torbido.models.features import has_missing, split_column
from torbido.models.metrics import regression_metrics
from torbido.models.moments import Moments
from torbido.plans.modelling import SEED, TrainConfig, train_linear
from torbido.plans.preparation import catalog_of
from torbido.plans.quality import _current_by_machine
from torbido.plans.scoring import FILTERED_LINEAR, STANDARD_LINEAR, prediction_column
from torbido.operators.ordering import gap_sessions
from torbido.schema import ROLES
from torbido.sources import tables
from torbido.workspace import materialize, new_run_dir

M, S, TM, V, I = ROLES.machine, ROLES.sensor, ROLES.time, ROLES.value, ROLES.id
CYCLE_GAP_S = 5.0


def cycles(readings: DataFrame, catalog: SensorCatalog, gap_s: float = CYCLE_GAP_S, with_end: bool = False) -> DataFrame:
    """One row per machine cycle: start, reading count and each sensor's value.

    A cycle is a maximal run of a machine's readings whose consecutive times
    differ by at most ``gap_s``.  A sensor's value is that of its latest-timed
    reading in the cycle (ties: greatest id); NaN is kept.  ``with_end`` adds the last time as ``cycle_end``.
    """
    r = readings.where(F.col(S).isin(catalog.names) & F.col(TM).isNotNull()).select(M, S, TM, I, V)
    tagged = gap_sessions(r, [M], TM, gap_s, tiebreak=[I], out="cycle_start")
    picks = [
        F.max_by(F.col(V), F.when(F.col(S) == F.lit(s), F.struct(TM, I))).alias(catalog.alias(s))
        for s in catalog.names
    ]
    end = [F.max(TM).alias("cycle_end")] if with_end else []
    return tagged.groupBy(M, "cycle_start").agg(*end, F.count(F.lit(1)).cast("long").alias("readings"), *picks)


def cycle_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine time-aligned cycles of the current readings."""
    catalog = catalog_of(spark, tables_dir)
    return cycles(_current_by_machine(spark, tables_dir), catalog)


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.where(~has_missing(F.array(*[F.col(c).cast("double") for c in columns])))


_PAIR_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c in ("a", "b") else T.DoubleType())
                             for c in ("a", "b", "n", "sa", "sb", "saa", "sbb", "sab", "ha", "hb",
                                       "low_a", "high_a", "low_b", "high_b")])


def _pair_sums(columns: list[str]):
    """Per partition: sums over rows where both sensors of a pair are numbers.

    Values are shifted by a value of each sensor taken from the partition's
    first batch holding it, so a constant sensor contributes exact zeros; the shifts
    ``ha``/``hb`` travel with the sums so they can be re-centred exactly.
    """
    d = len(columns)

    def run(batches):
        shift = np.full(d, np.nan)
        n, sa, saa, sab = (np.zeros((d, d)) for _ in range(4))
        low, high = np.full((d, d), np.inf), np.full((d, d), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            valid = ~np.isnan(x)
            for j in np.where(np.isnan(shift) & valid.any(axis=0))[0]:
                shift[j] = x[valid[:, j], j].min()
            z = np.where(valid, x - np.nan_to_num(shift), 0.0)
            m = valid.astype(float)
            n += m.T @ m
            sa += z.T @ m
            saa += (z * z).T @ m
            sab += z.T @ z
            for j in range(d):
                low[:, j] = np.minimum(low[:, j], np.where(valid & valid[:, [j]], x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(valid & valid[:, [j]], x, -np.inf).max(axis=0, initial=-np.inf))
        shift = np.nan_to_num(shift)
        rows = [(i, j, n[i, j], sa[i, j], sa[j, i], saa[i, j], saa[j, i], sab[i, j], shift[i], shift[j],
                 low[i, j], high[i, j], low[j, i], high[j, i])
                for i in range(d) for j in range(i + 1, d) if n[i, j] > 0]
        yield pd.DataFrame(rows, columns=[f.name for f in _PAIR_SCHEMA])
    return run


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of catalogue sensors over cycles.

    Pairwise-complete: a pair uses the cycles where both values are numbers.
    Each task reduces its cycles to pair sums with a few 21 x 21 matrix
    products (one pass over the cycles); the per-task sums are re-centred on a
    common shift and added by Spark.  r is NULL below two cycles or if
    either sensor is constant on the cycles that the pair shares.
    """
    catalog = catalog_of(spark, tables_dir)
    names = sorted(catalog.names)
    cols = [catalog.alias(s) for s in names]
    cyc = cycle_observations(spark, tables_dir).select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = cyc.mapInPandas(_pair_sums(cols), _PAIR_SCHEMA)
    pair = Window.partitionBy("a", "b")
    da = F.col("ha") - F.min("ha").over(pair)
    db = F.col("hb") - F.min("hb").over(pair)
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    common = parts.select(
        "a", "b", "n",
        (sa + n * da).alias("sa"), (sb + n * db).alias("sb"),
        (F.col("saa") + 2 * da * sa + n * da * da).alias("saa"),
        (F.col("sbb") + 2 * db * sb + n * db * db).alias("sbb"),
        (F.col("sab") + da * sb + db * sa + n * da * db).alias("sab"), "low_a", "high_a", "low_b", "high_b",
    )
    sums = common.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
                                       *[f(c).alias(c) for f, c in ((F.min, "low_a"), (F.max, "high_a"),
                                                                    (F.min, "low_b"), (F.max, "high_b"))])
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    var_a = F.col("saa") - F.try_divide(F.col("sa") * F.col("sa"), n)
    var_b = F.col("sbb") - F.try_divide(F.col("sb") * F.col("sb"), n)
    cov = F.col("sab") - F.try_divide(F.col("sa") * F.col("sb"), n)
    r = F.when(varied & (var_a > 0) & (var_b > 0), F.try_divide(cov, F.sqrt(var_a * var_b)))
    found = sums.select("a", "b", n.cast("long").alias("n"), r.alias("r"))
    every = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"))
                      for i in range(len(names)) for j in range(i + 1, len(names))])
    pairs = spark.range(1).select(F.inline(every))
    labels = F.array(*[F.lit(s) for s in names])
    out = pairs.join(found, on=["a", "b"], how="left")
    return out.select(F.element_at(labels, F.col("a") + 1).alias("sensor_a"),
                      F.element_at(labels, F.col("b") + 1).alias("sensor_b"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("r"))


def score_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cycle scored by every stored model version, linear and network.

    Each version adds one prediction expression; a generator turns them into
    rows, so the cycles are read once and never joined with the registry.
    """
    cyc = cycle_observations(spark, tables_dir)
    models = R.versions(tables.model_registry(spark, tables_dir))
    preds = [
        F.struct(F.lit(m.model_name).alias("model_name"), F.lit(m.trained_at).cast("timestamp").alias("trained_at"),
                 prediction_column(m, missing="null").alias("prediction"))
        for m in models
    ]
    return cyc.select(M, "cycle_start", F.inline(F.array(*preds))).select(
        "model_name", "trained_at", M, "cycle_start", "prediction")


def residuals_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the current filtered linear model on each machine's complete cycles."""
    catalog = catalog_of(spark, tables_dir)
    model = R.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    cyc = cycle_observations(spark, tables_dir)
    label = catalog.alias(catalog.label)
    used = _complete(cyc, [column_alias(f) for f in model.features] + [label])
    scored = used.select(M, F.col(label).alias("label"), prediction_column(model).alias("prediction"))
    return regression_metrics(scored, "label", "prediction", ["n", "rmse", "mae", "bias"], by=[M])


def daily_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of the standard linear model, each cycle scored by the
    version in force at its start (the latest trained at or before it)."""
    catalog = catalog_of(spark, tables_dir)
    reg = tables.model_registry(spark, tables_dir)
    versions = sorted(R.versions(reg, STANDARD_LINEAR), key=lambda m: m.trained_at, reverse=True)
    cyc = cycle_observations(spark, tables_dir)
    label = catalog.alias(catalog.label)
    features = sorted({column_alias(f) for m in versions for f in m.features})
    used = _complete(cyc, features + [label])
    start = F.col("cycle_start")
    pick_time, pick_pred = None, None
    for m in versions:
        in_force = start >= F.lit(m.trained_at).cast("timestamp")
        t = F.lit(m.trained_at).cast("timestamp")
        p = prediction_column(m)
        pick_time = F.when(in_force, t) if pick_time is None else pick_time.when(in_force, t)
        pick_pred = F.when(in_force, p) if pick_pred is None else pick_pred.when(in_force, p)
    if pick_time is None:
        raise LookupError(f"no {STANDARD_LINEAR} model in the registry")
    scored = used.select(utc_day("cycle_start").alias("day"), pick_time.alias("trained_at"),
                         F.col(label).alias("label"), pick_pred.alias("prediction")).where(F.col("trained_at").isNotNull())
    return regression_metrics(scored, "label", "prediction", ["n", "rmse", "r2"], by=["day", "trained_at"])


def _counted_cycles(spark: SparkSession, tables_dir: str, catalog: SensorCatalog) -> DataFrame:
    cyc = cycle_observations(spark, tables_dir)
    cols = [catalog.alias(f) for f in catalog.filtered] + [catalog.alias(catalog.label)]
    return _complete(cyc, cols)


def train_linear_cycles(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Tune, save and test the filtered turbidity model on complete cycles of all machines."""
    config = config or TrainConfig(scenario="filtered", model_name="filtered_linear_cycles")
    catalog = catalog_of(spark, tables_dir)
    counted = _counted_cycles(spark, tables_dir, catalog)
    return train_linear(spark, counted, catalog, catalog.filtered, config, key_cols=[M, "cycle_start"]).metrics


# ------------------------------------------------------- one model per machine

def _ridge_per_group(key: str, d: int, reg_param: float, elastic_net_param: float):
    def solve(batches):
        for pdf in batches:
            out_c, out_b = [], []
            for _, row in pdf.iterrows():
                n = float(row["n"])
                sums = np.asarray(row["sums"], dtype=float)
                prods = np.asarray(row["prods"], dtype=float).reshape(d + 1, d + 1)
                mean = sums / n
                fit = EN.fit(Moments(n, mean, prods - n * np.outer(mean, mean)), reg_param, elastic_net_param)
                out_c.append([float(c) for c in fit.coefficients])
                out_b.append(float(fit.intercept))
            yield pd.DataFrame({key: pdf[key], "coefficients": out_c, "intercept": out_b})
    return solve


def fit_per_group(examples: DataFrame, key: str, features: list[str], label: str, order_key: list[str],
                  min_rows: int = 50, reg_param: float = 0.1, elastic_net_param: float = 0.0, seed: int = SEED):
    """A separate standardised elastic-net model per ``key`` value with at least
    ``min_rows`` rows, split 80/20 per row (seeded hash of ``order_key``).

    All groups are fitted in one distributed pass: per-group scaler statistics
    (sample deviation, 0 when undefined), per-group sums of products of the
    standardised train rows (pre-aggregated in each task), then one small
    solve per group in an Arrow-batched function.  Returns the scored rows
    (``features``, ``label``, ``split``, ``prediction``) and the fitted models
    (``key``, scaler statistics, ``coefficients``, ``intercept``).
    """
    d = len(features)
    rows = examples.select(key, *order_key, *features, F.col(label).alias("label"))
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    stats = rows.groupBy(key).agg(*[F.avg(f).alias(f"_m{j}") for j, f in enumerate(features)],
                                  *[F.stddev_samp(f).alias(f"_s{j}") for j, f in enumerate(features)])
    eligible = rows.join(sizes.where(F.col("_rows") >= min_rows), on=key).join(stats, on=key)
    z = []
    for j, f in enumerate(features):
        sd = F.col(f"_s{j}")
        z.append(F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(f) - F.col(f"_m{j}")) / sd))
    tagged = eligible.select(key, F.array(*z).alias("features"), "label",
                             split_column(seed, [key, *order_key]).alias("split"))
    xs = [F.col("features")[j] for j in range(d)] + [F.col("label")]
    sums = tagged.where(F.col("split") == "train").groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x) for x in xs]).alias("sums"),
        F.array(*[F.sum(xs[j] * xs[k]) for j in range(d + 1) for k in range(d + 1)]).alias("prods"),
    )
    schema = T.StructType([T.StructField(key, examples.schema[key].dataType),
                           T.StructField("coefficients", T.ArrayType(T.DoubleType())),
                           T.StructField("intercept", T.DoubleType())])
    fits = sums.mapInPandas(_ridge_per_group(key, d, reg_param, elastic_net_param), schema)
    scored = tagged.join(fits, on=key, how="left").withColumn(
        "prediction", F.col("intercept") + F.aggregate(
            F.arrays_zip(F.col("features").alias("x"), F.col("coefficients").alias("c")), F.lit(0.0),
            lambda acc, t: acc + t["x"] * t["c"]))
    models = fits.join(stats, on=key)
    return scored, models


def train_linear_by_machine(spark: SparkSession, tables_dir: str, min_cycles: int = 50,
                            reg_param: float = 0.1, elastic_net_param: float = 0.0,
                            model_table: str | None = None) -> DataFrame:
    """A separate ridge turbidity model for every machine with at least
    ``min_cycles`` complete cycles, and each model's test error.

    The models are written as one table in the registry layout, one row per
    machine, named after the machine.
    """
    catalog = catalog_of(spark, tables_dir)
    feats = [catalog.alias(f) for f in catalog.filtered]
    d = len(feats)
    label = catalog.alias(catalog.label)
    counted = materialize(_counted_cycles(spark, tables_dir, catalog).select(M, "cycle_start", *feats, label),
                          "machine-cycles")
    scored, fitted = fit_per_group(counted, M, feats, label, ["cycle_start"], min_cycles, reg_param, elastic_net_param)
    counts = scored.groupBy(M).agg(
        F.count(F.when(F.col("split") == "train", 1)).cast("long").alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).cast("long").alias("n_test"),
    )
    test_metrics = regression_metrics(scored.where(F.col("split") == "test"), "label", "prediction", ["rmse", "r2"], by=[M])
    result = counts.join(test_metrics, on=M, how="left").select(M, "n_train", "n_test", "rmse", "r2")
    models = fitted.select(
        F.concat(F.lit("ridge_"), F.col(M)).alias("model_name"), F.lit("linear").alias("kind"),
        F.lit(catalog.label).alias("label"), F.array(*[F.lit(f) for f in catalog.filtered]).alias("features"),
        F.lit(True).alias("scaled"),
        F.array(*[F.col(f"_m{j}") for j in range(d)]).alias("means"),
        F.array(*[F.coalesce(F.col(f"_s{j}"), F.lit(0.0)) for j in range(d)]).alias("stds"),
        "coefficients", "intercept", F.current_timestamp().alias("trained_at"),
    )
    # Each run writes a new version of the per-machine model table.
    target = model_table or os.path.join(new_run_dir(spark, "per-machine-ridge"), "models")
    models.write.parquet(target)
    return result


def drift_by_machine_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly error of the current filtered linear model per machine, over its
    complete cycles; weeks start on Monday (UTC).  A machine whose error grows
    week by week points at a drifting sensor on that machine."""
    catalog = catalog_of(spark, tables_dir)
    model = R.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    cyc = cycle_observations(spark, tables_dir)
    label = catalog.alias(catalog.label)
    used = _complete(cyc, [column_alias(f) for f in model.features] + [label])
    day = utc_day("cycle_start")
    week = F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
    scored = used.select(M, week.alias("week"), F.col(label).alias("label"), prediction_column(model).alias("prediction"))
    return regression_metrics(scored, "label", "prediction", ["n", "rmse", "mae", "bias"], by=[M, "week"])
