"""The turbidity model from week to week: retrained and replaced if that helps, and used to explain changes."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torbido.functions.names import column_alias
from torbido.models import elastic_net as EN
from torbido.models import registry
from torbido.models.model import linear_model, publish_models
from torbido.plans.cycles import M
from torbido.plans.preparation import catalog_of
from torbido.plans.scoring import FILTERED_LINEAR
from torbido.plans.usable_cycles import SAME_FIT, scaled_moments, weekly_cycles
from torbido.sources import tables
from torbido.workspace import models_dir


def slopes(model: registry.StoredModel) -> list[float]:
    """Change of a linear model's prediction per unit of each sensor; 0 for sensors that never varied in training."""
    stds = model.stds if model.scaled else [1.0] * len(model.features)
    return [c / s if s else 0.0 for c, s in zip(model.coefficients, stds)]


def explain_turbidity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each machine's water got clearer or cloudier since its week before: what each sensor of the current
    filtered model contributed, and what these leave unexplained."""
    catalog = catalog_of(spark, tables_dir)
    model = registry.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    columns, label = [column_alias(f) for f in model.features], catalog.alias(catalog.label)
    means = weekly_cycles(spark, tables_dir, catalog).groupBy(M, "week").agg(*[F.avg(c).alias(c) for c in [*columns, label]])

    # A machine has one row per week here.
    before = Window.partitionBy(M).orderBy("week")
    changes = means.select(M, "week", F.lag("week").over(before).alias("previous_week"),
                           *[(F.col(c) - F.lag(c).over(before)).alias(c) for c in [*columns, label]]).where(
        "previous_week is not null")
    parts = [F.col(c) * slope if slope else F.lit(0.0) for c, slope in zip(columns, slopes(model))]
    sensors = F.array(*[F.struct(F.lit(f).alias("nome_parametro"), F.col(c).alias("change"), p.alias("contribution"))
                        for f, c, p in zip(model.features, columns, parts)])
    return changes.select(M, "week", "previous_week", F.inline(sensors), F.col(label).alias("turbidity_change"),
                          (F.col(label) - reduce(add, parts)).alias("unexplained"))


def rescaled(model: registry.StoredModel, features: list[str], means: list[float], stds: list[float]) -> EN.LinearFit:
    """``model`` on ``features`` standardised by ``means`` and ``stds``, for the label less its mean (the last of both)."""
    weights, intercept = np.zeros(len(features)), model.intercept - means[-1]
    for f, slope, mean in zip(model.features, slopes(model), model.means if model.scaled else [0.0] * len(model.features)):
        j = features.index(f)
        weights[j] = slope * stds[j]
        intercept += slope * (means[j] - mean)
    return EN.LinearFit(weights, intercept)


def weekly_promotions(weeks: dict, current: EN.LinearFit, reg_param: float = 0.1) -> tuple[list[tuple], list[EN.LinearFit]]:
    """Each week, compare the model in service with a candidate trained on all weeks before.

    ``weeks`` has the moments of each week, ``current`` serves first.  A candidate that predicts a week better
    serves from the next one on.  Returns (week, n_test, rmse_current, rmse_candidate, promoted, in_service)
    per tested week, in_service being the week whose candidate serves, and the promoted models.
    """
    rows, promoted, past, serving = [], [], None, None
    for week in sorted(weeks):
        now = weeks[week]
        if past is not None:
            candidate = EN.fit(past, reg_param, 0.0)
            old, new = (float(np.sqrt(EN.sse(now, fit) / now.n)) for fit in (current, candidate))
            better = new < old * (1 - SAME_FIT)
            rows.append((week, int(now.n), old, new, better, serving))
            if better:
                current, serving = candidate, week
                promoted.append(candidate)
        past = now if past is None else past + now
    return rows, promoted


def promote_model(spark: SparkSession, tables_dir: str, model_name: str = "filtered_ridge_in_service",
                  model_dir: str | None = None) -> DataFrame:
    """Retrain the filtered model every week and put it into service if it beats the one that serves.

    The registry's model and each promoted one are saved as versions of ``model_name``.  Scoring jobs load the
    newest (:func:`torbido.models.model.load_named`); :func:`torbido.models.model.put_back` returns to an earlier one.
    """
    catalog = catalog_of(spark, tables_dir)
    features, first = catalog.filtered, registry.latest(tables.model_registry(spark, tables_dir), FILTERED_LINEAR)
    weeks, means, stds = scaled_moments(weekly_cycles(spark, tables_dir, catalog), catalog, features, "week")
    rows, promoted = weekly_promotions(weeks, rescaled(first, features, means, stds)) if weeks else ([], [])
    versions = [linear_model([column_alias(f) for f in first.features], first.means if first.scaled else None,
                             first.stds if first.scaled else None, first.coefficients, first.intercept)]
    versions += [linear_model([catalog.alias(f) for f in features], means[:-1], stds[:-1], fit.coefficients,
                              fit.intercept + means[-1]) for fit in promoted]
    publish_models(spark, model_dir or models_dir(spark), model_name, versions)
    return spark.createDataFrame(rows, "week date, n_test bigint, rmse_current double, rmse_candidate double, "
                                       "promoted boolean, in_service date")
