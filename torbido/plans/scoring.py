"""Scoring stored models against aligned observations, and reading the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.functions.names import column_alias
from torbido.functions.predict import linear_prediction, network_prediction
from torbido.models import registry as R
from torbido.models.metrics import regression_metrics
from torbido.plans.preparation import catalog_of, wide_observations_by_machine
from torbido.schema import ROLES
from torbido.sources import tables

FILTERED_LINEAR = "filtered_ridge"
FILTERED_NETWORK = "filtered_network"
STANDARD_LINEAR = "standard_ridge"


def prediction_column(model: R.StoredModel, missing: str = "nan"):
    """Prediction of a stored model from the wide-table sensor columns."""
    xs = [F.col(f"`{column_alias(f)}`").cast("double") for f in model.features]
    means = model.means if model.scaled else None
    stds = model.stds if model.scaled else None
    if model.is_linear:
        return linear_prediction(xs, model.coefficients, model.intercept, means, stds, missing=missing)
    return network_prediction(xs, model.layers, means, stds)


def _score_wide(spark: SparkSession, tables_dir: str, model_name: str, missing: str) -> DataFrame:
    catalog = catalog_of(spark, tables_dir)
    model = R.latest(tables.model_registry(spark, tables_dir), model_name)
    wide = wide_observations_by_machine(spark, tables_dir)
    return wide.select(
        ROLES.machine, "ordinal",
        F.col(catalog.alias(catalog.label)).alias("label"),
        prediction_column(model, missing=missing).alias("prediction"),
    )


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine wide rows scored by the current filtered linear model."""
    return _score_wide(spark, tables_dir, FILTERED_LINEAR, "nan")


def score_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-machine wide rows scored by the filtered network model."""
    return _score_wide(spark, tables_dir, FILTERED_NETWORK, "null")


def regression_metrics_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R² of the current filtered linear model against measured turbidity."""
    return regression_metrics(score_linear(spark, tables_dir), "label", "prediction", ["n", "rmse", "r2"])


def regression_metrics_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R² of the network model against measured turbidity."""
    return regression_metrics(score_network(spark, tables_dir), "label", "prediction", ["n", "mse", "mae", "r2"])


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every linear model version's terms, stored and on the raw sensor scale.

    For a scaled model, raw = coefficient / std (0 when std is 0) and the raw
    intercept subtracts coefficient * mean / std over features with std != 0.
    """
    reg = tables.model_registry(spark, tables_dir).where(F.col("kind") == "linear")
    reg = reg.dropDuplicates(["model_name", "trained_at"])
    nulls = F.array_repeat(F.lit(None).cast("double"), F.size("features"))
    zipped = F.arrays_zip(
        F.col("features").alias("f"),
        F.coalesce(F.col("coefficients"), nulls).alias("c"),
        F.coalesce(F.col("means"), nulls).alias("m"),
        F.coalesce(F.col("stds"), nulls).alias("s"),
    )
    raw_term = lambda t: F.when(~F.col("scaled"), t["c"]).when(t["s"] == 0, F.lit(0.0)).otherwise(t["c"] / t["s"])
    shift = F.aggregate(
        zipped, F.lit(0.0),
        lambda acc, t: acc + F.when(F.col("scaled") & (t["s"] != 0) & t["c"].isNotNull(),
                                    t["c"] * t["m"] / t["s"]).otherwise(F.lit(0.0)),
    )
    terms = reg.select(
        "model_name", "trained_at", "scaled", "intercept", shift.alias("shift"),
        F.posexplode(F.transform(zipped, lambda t: F.struct(t["f"].alias("term"), t["c"].alias("stored"), raw_term(t).alias("raw")))).alias("pos", "t"),
    )
    features = terms.select(
        "model_name", "trained_at", F.col("t.term").alias("term"), (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.stored").alias("stored"), F.col("t.raw").alias("raw"),
    )
    intercepts = reg.select(
        "model_name", "trained_at", F.lit("intercept").alias("term"), F.lit(0).cast("int").alias("position"),
        F.col("intercept").alias("stored"),
        (F.col("intercept") - shift).alias("raw"),
    )
    return features.unionByName(intercepts)
