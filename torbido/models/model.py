"""A scoring model that carries its feature list, its scaler and its regressor.

A saved model is a Spark ML ``PipelineModel`` of three stages:

* :class:`SensorAssembler` packs the named sensor columns into an array;
* :class:`ArrayStandardizer` standardises each position with stored means and
  deviations;
* :class:`LinearScorer` or :class:`NetworkScorer` appends ``prediction``.

Stages are Python ML stages saved with Spark's default parameter writer, so a
model saved by the training job loads with ``PipelineModel.load`` for batch
tables and streaming DataFrames alike.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torbido.functions.predict import linear_prediction, network_prediction
from torbido.models.features import has_missing, standardized

NAN = float("nan")


class SensorAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pack sensor columns into ``array<double>``; ``skip`` drops incomplete rows,
    ``keep`` writes missing values as NaN."""

    handleInvalid = Param(Params._dummy(), "handleInvalid", "skip or keep", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features", handleInvalid="keep"):
        super().__init__()
        self._setDefault(outputCol="features", handleInvalid="keep")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = [F.col(f"`{c}`").cast("double") for c in self.getInputCols()]
        out = self.getOutputCol()
        if self.getOrDefault(self.handleInvalid) == "skip":
            packed = df.withColumn(out, F.array(*cols))
            return packed.where(~has_missing(F.col(out)))
        return df.withColumn(out, F.array(*[F.coalesce(c, F.lit(NAN)) for c in cols]))


class ArrayStandardizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / std per position with stored statistics; std 0 gives 0."""

    means = Param(Params._dummy(), "means", "per-position means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "per-position deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="scaled", means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        return df.withColumn(self.getOutputCol(), standardized(F.col(self.getInputCol()), means, stds))


class LinearScorer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """intercept + coefficients . x on an array column; NaN when an input is missing."""

    coefficients = Param(Params._dummy(), "coefficients", "weights", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)
    missing = Param(Params._dummy(), "missing", "nan or null", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="scaled", outputCol="prediction", coefficients=None, intercept=0.0, missing="nan"):
        super().__init__()
        self._setDefault(missing="nan")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        coefs = self.getOrDefault(self.coefficients)
        xs = [F.col(self.getInputCol())[j] for j in range(len(coefs))]
        pred = linear_prediction(xs, coefs, self.getOrDefault(self.intercept), missing=self.getOrDefault(self.missing))
        return df.withColumn(self.getOutputCol(), pred)


class NetworkScorer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Dense network forward pass on an array column; NULL when an input is missing."""

    layersJson = Param(Params._dummy(), "layersJson", "layers as JSON", typeConverter=TypeConverters.toString)
    size = Param(Params._dummy(), "size", "input width", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="scaled", outputCol="prediction", layersJson=None, size=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        layers = json.loads(self.getOrDefault(self.layersJson))
        xs = [F.col(self.getInputCol())[j] for j in range(self.getOrDefault(self.size))]
        return df.withColumn(self.getOutputCol(), network_prediction(xs, layers))


def _scaler_stats(means, stds, d: int) -> tuple[list[float], list[float]]:
    """Stored scaler statistics; an undefined mean or deviation (fewer than two
    rows) is stored as 0, which scales that feature to 0."""
    means = [0.0 if m is None or m != m else float(m) for m in means] if means is not None else [0.0] * d
    stds = [0.0 if s is None or s != s else float(s) for s in stds] if stds is not None else [1.0] * d
    return means, stds


def linear_model(features: Sequence[str], means, stds, coefficients, intercept, missing: str = "nan") -> PipelineModel:
    """A saveable linear model over raw sensor columns."""
    d = len(features)
    means, stds = _scaler_stats(means, stds, d)
    return PipelineModel(stages=[
        SensorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
        ArrayStandardizer(inputCol="features", outputCol="scaled", means=means, stds=stds),
        LinearScorer(inputCol="scaled", outputCol="prediction", coefficients=[float(c) for c in coefficients],
                     intercept=float(intercept), missing=missing),
    ])


def network_model(features: Sequence[str], means, stds, layers: list[dict]) -> PipelineModel:
    """A saveable network model over raw sensor columns."""
    d = len(features)
    means, stds = _scaler_stats(means, stds, d)
    return PipelineModel(stages=[
        SensorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
        ArrayStandardizer(inputCol="features", outputCol="scaled", means=means, stds=stds),
        NetworkScorer(inputCol="scaled", outputCol="prediction", layersJson=json.dumps(layers), size=d),
    ])


def save_model(model: PipelineModel, path: str) -> str:
    """Save to a new ``path`` (an existing path is an error, never overwritten)."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


_INDEX = "_index"


_INDEX_DDL = "name string, version string, path string"


def _list_newest(spark, models_root: str, name: str, paths: Sequence[str]) -> None:
    """Add saved models to the index in one file, the last one as the newest version of ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    rows = [(name, f"{stamp}-{i:06d}-{uuid.uuid4().hex[:8]}", path) for i, path in enumerate(paths)]
    spark.createDataFrame(rows, _INDEX_DDL).coalesce(1).write.mode("append").json(os.path.join(models_root, _INDEX))


def publish_models(spark, models_root: str, name: str, models: Sequence[PipelineModel]) -> list[str]:
    """Save ``models`` as versions of ``name``, oldest first, and list them all at once.

    A job that loads ``name`` meanwhile gets the former version or the last of these, never one in between.
    """
    paths = [save_model(m, os.path.join(models_root, name, f"version={uuid.uuid4().hex}")) for m in models]
    _list_newest(spark, models_root, name, paths)
    return paths


def publish_model(spark, models_root: str, name: str, model: PipelineModel) -> str:
    """Save ``model`` as the newest version of ``name`` under ``models_root``.

    Every save writes a new version folder and appends one line to the root's
    index; nothing earlier is removed.  Loading by name returns the newest
    version, so saving replaces an earlier model of the same name.
    """
    return publish_models(spark, models_root, name, [model])[0]


def put_back(spark, models_root: str, name: str, path: str) -> None:
    """Make the earlier version of ``name`` saved at ``path`` the newest again."""
    if path not in model_paths(spark, models_root, name):
        raise LookupError(f"{path} is no version of {name!r} under {models_root}")
    _list_newest(spark, models_root, name, [path])


def model_paths(spark, models_root: str, name: str) -> list[str]:
    """Where the versions of ``name`` are saved, in the order in which they became the newest."""
    listed = spark.read.schema(_INDEX_DDL).json(os.path.join(models_root, _INDEX)).where(F.col("name") == name)
    return [r["path"] for r in listed.orderBy("version").collect()]


def latest_model_path(spark, models_root: str, name: str) -> str:
    rows = (spark.read.schema(_INDEX_DDL).json(os.path.join(models_root, _INDEX))
            .where(F.col("name") == name).orderBy(F.col("version").desc()).limit(1).collect())
    if not rows:
        raise LookupError(f"no saved model named {name!r} under {models_root}")
    return rows[0]["path"]


def load_named(spark, models_root: str, name: str) -> PipelineModel:
    """The newest saved version of ``name``."""
    return load_model(latest_model_path(spark, models_root, name))


def feature_columns(model: PipelineModel) -> list[str]:
    """The sensor columns a saved model reads, in order."""
    return list(model.stages[0].getInputCols())


