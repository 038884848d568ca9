"""Feature building, fitting, tuning, training and model persistence.

Training job (linear)::

    observations -> assemble (skip incomplete) -> standardise -> split 80/20
    -> 3-fold cross-validation over the tuning grid -> refit on train rows
    -> save assembler + scaler + regressor as one model -> test metrics

The grid search aggregates per-fold sufficient statistics once and solves
every candidate on the driver from (d + 1)^2 numbers per fold, so its cost
does not grow with the number of candidates times the data size.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torbido.catalog import SensorCatalog
from torbido.functions.values import is_number
from torbido.models import elastic_net as EN
from torbido.models import moments as MOM
from torbido.models.features import assemble, fit_standardizer, fold_column, split_column, standardized
from torbido.models.metrics import regression_metrics
from torbido.models.model import linear_model, load_model, publish_model, save_model
from torbido.plans.preparation import (
    PrepareConfig,
    catalog_of,
    filtered_with_label,
    prepare,
    wide_observations_by_machine,
)
from torbido.schema import ROLES
from torbido.sources import tables
from torbido.workspace import materialize, models_dir, new_run_dir

SEED = 42


@dataclass(frozen=True)
class TrainConfig:
    """A training run, validated before any data is read.

    scenario: ``"filtered"`` (the catalogue's filtered features, in order) or
        ``"standard"`` (every non-label sensor, in code-point order of name).
    model_name: name the fitted model is saved under (replacing an earlier one);
        ``None`` means the model is not saved.
    """

    scenario: str = "filtered"
    model_name: str | None = "filtered_linear"
    train_fraction: float = 0.8
    folds: int = 3
    seed: int = SEED
    grid: tuple = field(default_factory=lambda: tuple(EN.default_grid()))
    scaling: bool = True
    scale_on: str = "all"

    def __post_init__(self):
        if self.scenario not in ("filtered", "standard"):
            raise ValueError(f"unknown scenario {self.scenario!r}")
        if not 0.0 < self.train_fraction < 1.0:
            raise ValueError("train_fraction must lie strictly between 0 and 1")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not self.grid:
            raise ValueError("the tuning grid is empty")
        if self.scale_on not in ("all", "train"):
            raise ValueError("scale_on must be 'all' or 'train'")
        for c in self.grid:
            if c.reg_param < 0 or not 0.0 <= c.elastic_net_param <= 1.0 or c.max_iter < 1:
                raise ValueError(f"invalid grid candidate {c}")


# ------------------------------------------------------------ examples


def _examples(obs: DataFrame, catalog: SensorCatalog, features: list[str], seed: int,
              key_cols: list[str] | None, train_fraction: float = 0.8,
              scale_on: str = "all") -> tuple[DataFrame, list, list]:
    """Assemble (skip incomplete rows), standardise, split.

    ``scale_on="all"`` fits the scaler on every kept row before the split;
    ``"train"`` fits it on the train rows only, so test rows do not leak into
    the scaling.

    Returns the rows with raw feature columns, ``features`` (standardised),
    ``label``, ``split`` and the scaler statistics.
    """
    aliases = [catalog.alias(f) for f in features]
    label = catalog.alias(catalog.label)
    # Observations feed the scaler fit, the fold statistics and the test
    # scoring, so they are written once.  The written table is also a leaf for
    # later plans: filters on arrays of grouped pivot columns otherwise send the
    # optimizer's constraint inference into a combinatorial search.
    obs = materialize(obs, "observations")
    assembled = assemble(obs, aliases, out="raw_features", invalid="skip").select(
        *[F.col(f"`{a}`") for a in aliases], "raw_features", F.col(label).alias("label"),
        *[F.col(k) for k in (key_cols or []) if k not in aliases])
    keys = key_cols if key_cols else ["raw_features", "label"]
    split = assembled.withColumn("split", split_column(seed, keys, weights=(train_fraction, 1.0 - train_fraction)))
    if scale_on not in ("all", "train"):
        raise ValueError("scale_on must be 'all' or 'train'")
    basis = split if scale_on == "all" else split.where(F.col("split") == "train")
    means, stds = fit_standardizer(basis, "raw_features", len(aliases))
    out = split.withColumn("features", standardized(F.col("raw_features"), means, stds))
    return out, means, stds


def _filtered_observations(spark: SparkSession, tables_dir: str, catalog: SensorCatalog) -> DataFrame:
    sensors = tuple(filtered_with_label(catalog))
    return prepare(tables.readings(spark, tables_dir), catalog, PrepareConfig(sensors=sensors)).drop("n")


def build_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised feature vectors, label and train/test split of the filtered scenario."""
    catalog = catalog_of(spark, tables_dir)
    obs = _filtered_observations(spark, tables_dir, catalog)
    ex, _, _ = _examples(obs, catalog, catalog.filtered, SEED, None)
    return ex.select("features", "label", "split")


def _assembled_by_machine(spark: SparkSession, tables_dir: str, invalid: str) -> tuple[DataFrame, SensorCatalog]:
    catalog = catalog_of(spark, tables_dir)
    wide = wide_observations_by_machine(spark, tables_dir)
    out = assemble(wide, [catalog.alias(f) for f in catalog.filtered], invalid=invalid)
    label = catalog.alias(catalog.label)
    return out.select(ROLES.machine, "ordinal", "features", F.col(label).alias("label")), catalog


def assemble_features_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine wide rows with all filtered features present, packed in order."""
    return _assembled_by_machine(spark, tables_dir, "skip")[0]


def assemble_features_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-machine wide row packed, missing features as NaN."""
    return _assembled_by_machine(spark, tables_dir, "keep")[0]


def _standardised(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, SensorCatalog, list, list]:
    assembled, catalog = _assembled_by_machine(spark, tables_dir, "skip")
    # Read by the scaler fit and again by whatever uses the scaled rows.
    assembled = materialize(assembled, "assembled-examples")
    means, stds = fit_standardizer(assembled, "features", len(catalog.filtered))
    return assembled.withColumn("features", standardized(F.col("features"), means, stds)), catalog, means, stds


def standardise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled examples with each position scaled to mean 0 and sample deviation 1."""
    return _standardised(spark, tables_dir)[0]


def split_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test for each assembled example, seeded and partition-independent."""
    ex = assemble_features_skip(spark, tables_dir)
    return ex.select(ROLES.machine, "ordinal", split_column(SEED, [ROLES.machine, "ordinal"]).alias("split"))


# ---------------------------------------------------------------- fitting


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(is_number("label"))


def _terms(spark: SparkSession, names: list[str], fit: EN.LinearFit) -> DataFrame:
    rows = [("intercept", float(fit.intercept))] + [(n, float(c)) for n, c in zip(names, fit.coefficients)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def fit_elastic_net(spark: SparkSession, tables_dir: str, reg_param: float = 0.1, elastic_net_param: float = 0.5) -> DataFrame:
    """One elastic-net fit of turbidity on the standardised filtered features."""
    ex, catalog, _, _ = _standardised(spark, tables_dir)
    d = len(catalog.filtered)
    m = MOM.gather(_labelled(ex), "features", "label", d).get(None, MOM.empty(d))
    return _terms(spark, catalog.filtered, EN.fit(m, reg_param, elastic_net_param))


def _grid_table(spark: SparkSession, grid, scores) -> DataFrame:
    best = EN.best_index(scores)
    rows = [(c.max_iter, float(c.reg_param), float(c.elastic_net_param), float(s), i == best)
            for i, (c, s) in enumerate(zip(grid, scores))]
    schema = T.StructType([
        T.StructField("max_iter", T.IntegerType()), T.StructField("reg_param", T.DoubleType()),
        T.StructField("elastic_net_param", T.DoubleType()), T.StructField("mean_rmse", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def _fold_moments(df: DataFrame, d: int, folds: int, seed: int, keys) -> list[MOM.Moments]:
    tagged = df.withColumn("_fold", fold_column(seed, keys, folds))
    by_fold = MOM.gather(tagged, "features", "label", d, group_col="_fold")
    return [by_fold.get(i, MOM.empty(d)) for i in range(folds)]


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold validation RMSE of all 36 grid candidates, winner marked."""
    ex, catalog, _, _ = _standardised(spark, tables_dir)
    d = len(catalog.filtered)
    folds = _fold_moments(_labelled(ex), d, 3, SEED, [ROLES.machine, "ordinal"])
    grid = EN.default_grid()
    return _grid_table(spark, grid, EN.cross_validate(folds, grid))


# ---------------------------------------------------------------- training


@dataclass(frozen=True)
class TrainResult:
    metrics: DataFrame
    cv_scores: DataFrame
    model_path: str | None
    model: PipelineModel


def train_linear(spark: SparkSession, obs: DataFrame, catalog: SensorCatalog, features: list[str],
                 config: TrainConfig, key_cols: list[str] | None = None, model_dir: str | None = None) -> TrainResult:
    """Tune, refit, save and evaluate an elastic-net model on observations ``obs``."""
    ex, means, stds = _examples(obs, catalog, features, config.seed, key_cols, config.train_fraction, config.scale_on)
    if not config.scaling:
        means, stds = [0.0] * len(features), [1.0] * len(features)
        ex = ex.withColumn("features", F.col("raw_features"))
    ex = _labelled(ex)
    d = len(features)
    train = ex.where(F.col("split") == "train")
    keys = key_cols if key_cols else ["raw_features", "label"]
    folds = _fold_moments(train, d, config.folds, config.seed, keys)
    n_train = sum(f.n for f in folds)
    if n_train == 0:
        raise ValueError("the training set is empty: no labelled examples fell in the train split")
    grid = list(config.grid)
    scores = EN.cross_validate(folds, grid)
    best = grid[EN.best_index(scores)]
    total = folds[0]
    for f in folds[1:]:
        total = total + f
    final = EN.fit(total, best.reg_param, best.elastic_net_param)
    model = linear_model([catalog.alias(f) for f in features], means, stds, final.coefficients, final.intercept)
    path = None
    if config.model_name:
        path = publish_model(spark, model_dir or models_dir(spark), config.model_name, model)
        model = load_model(path)
    test = ex.where(F.col("split") == "test")
    scored = model.transform(test.drop("features"))
    m = regression_metrics(scored, "label", "prediction", ["n", "rmse", "r2"]).first()
    metrics = spark.createDataFrame(
        [(m["rmse"], m["r2"], int(n_train), int(m["n"]), best.max_iter, float(best.reg_param), float(best.elastic_net_param))],
        "rmse double, r2 double, n_train bigint, n_test bigint, max_iter int, reg_param double, elastic_net_param double",
    )
    cv = _grid_table(spark, grid, scores)
    if path:
        # The tuning record travels with the model version it chose.
        cv.write.parquet(path + "_cv_scores")
    return TrainResult(metrics, cv, path, model)


def train_linear_filtered(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Tune, save and test the elastic-net turbidity model on the five filtered sensors."""
    config = config or TrainConfig(scenario="filtered", model_name="filtered_linear")
    catalog = catalog_of(spark, tables_dir)
    obs = _filtered_observations(spark, tables_dir, catalog)
    return train_linear(spark, obs, catalog, catalog.filtered, config).metrics


def train_linear_standard(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Tune, save and test the elastic-net turbidity model on every other sensor."""
    config = config or TrainConfig(scenario="standard", model_name="standard_linear")
    catalog = catalog_of(spark, tables_dir)
    obs = prepare(tables.readings(spark, tables_dir), catalog, PrepareConfig(sensors=tuple(catalog.names))).drop("n")
    return train_linear(spark, obs, catalog, catalog.non_label_by_name, config).metrics


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a ridge model with its scaler, save it, load it, and score with both."""
    assembled, catalog = _assembled_by_machine(spark, tables_dir, "skip")
    labelled = materialize(_labelled(assembled), "roundtrip-examples")
    d = len(catalog.filtered)
    means, stds = fit_standardizer(labelled, "features", d)
    scaled = labelled.withColumn("features", standardized(F.col("features"), means, stds))
    m = MOM.gather(scaled, "features", "label", d).get(None, MOM.empty(d))
    fit = EN.fit(m, 0.1, 0.0)
    aliases = [catalog.alias(f) for f in catalog.filtered]
    model = linear_model(aliases, means, stds, fit.coefficients, fit.intercept)
    path = save_model(model, os.path.join(new_run_dir(spark, "roundtrip"), "model"))
    loaded = load_model(path)
    raw = labelled.select(ROLES.machine, "ordinal", *[F.col("features")[j].alias(a) for j, a in enumerate(aliases)])
    before = model.transform(raw).select(ROLES.machine, "ordinal", *aliases, F.col("prediction").alias("before"))
    both = loaded.transform(before).select(ROLES.machine, "ordinal", "before", F.col("prediction").alias("after"))
    return both


def fit_network(obs: DataFrame, catalog: SensorCatalog, features: list[str], config,
                key_cols: list[str] | None = None) -> tuple[PipelineModel, list[dict], DataFrame]:
    """Train a network on the train rows of ``obs``: the model, its errors by epoch, and the test rows."""
    from torbido.models.model import network_model
    from torbido.models.neural import train_network

    ex, means, stds = _examples(obs, catalog, features, SEED, key_cols)
    ex = _labelled(ex)
    trained = train_network(ex.where(F.col("split") == "train"), len(features), config)
    model = network_model([catalog.alias(f) for f in features], means, stds, trained.layers)
    return model, trained.history, ex.where(F.col("split") == "test").drop("features")


def train_network_model(spark: SparkSession, obs: DataFrame, catalog: SensorCatalog, features: list[str], config,
                        model_name: str | None, model_dir: str | None = None, key_cols: list[str] | None = None) -> DataFrame:
    """Train, save and test a network on observations ``obs``: one row of errors per epoch."""
    model, history, test = fit_network(obs, catalog, features, config, key_cols)
    if model_name:
        model = load_model(publish_model(spark, model_dir or models_dir(spark), model_name, model))
    m = regression_metrics(model.transform(test), "label", "prediction", ["mse", "mae", "r2"]).first()
    rows = [(h["epoch"], h["train_mse"], h["train_mae"], h["val_mse"], h["val_mae"], m["mse"], m["mae"], m["r2"])
            for h in history]
    return spark.createDataFrame(rows, "epoch int, train_mse double, train_mae double, val_mse double, val_mae double, "
                                       "test_mse double, test_mae double, test_r2 double")


def train_neural_filtered(spark: SparkSession, tables_dir: str, config=None, model_name: str | None = "filtered_network_trained",
                          model_dir: str | None = None) -> DataFrame:
    """Train the turbidity network on the filtered examples; per-epoch errors and
    the saved network's test errors, one row per epoch."""
    from torbido.models.neural import NetworkConfig

    config = config or NetworkConfig()
    catalog = catalog_of(spark, tables_dir)
    obs = _filtered_observations(spark, tables_dir, catalog)
    return train_network_model(spark, obs, catalog, catalog.filtered, config, model_name, model_dir)


def train_linear_distinct(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """The filtered training job on every distinct observation instead of only
    the repeated ones, so unique rows are not thrown away."""
    config = config or TrainConfig(scenario="filtered", model_name="filtered_linear_distinct")
    catalog = catalog_of(spark, tables_dir)
    sensors = tuple(filtered_with_label(catalog))
    obs = prepare(tables.readings(spark, tables_dir), catalog, PrepareConfig(sensors=sensors, rows="distinct")).drop("n")
    return train_linear(spark, obs, catalog, catalog.filtered, config).metrics
