"""Prediction expressions for linear and network models.

Linear models are plain arithmetic on columns and stay inside Spark's
generated code.  A network's forward pass is a few matrix products per batch
of rows; it runs in an Arrow-batched pandas function with NumPy.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

NAN = float("nan")


def _any_missing(xs: Sequence[Column]) -> Column:
    return F.exists(F.array(*xs), lambda x: x.isNull() | F.isnan(x))


def linear_prediction(
    xs: Sequence[Column],
    coefficients: Sequence[float],
    intercept: float,
    means: Sequence[float] | None = None,
    stds: Sequence[float] | None = None,
    missing: str = "nan",
) -> Column:
    """intercept + sum(coef * (x - mean) / std); a std of 0 adds nothing.

    Without means and stds the raw values are used.  A NULL or NaN input gives
    NaN (``missing="nan"``) or NULL (``missing="null"``).  A model stored
    without coefficients or intercept predicts NULL from complete inputs.
    """
    fallback = F.lit(NAN) if missing == "nan" else F.lit(None).cast("double")
    if coefficients is None or intercept is None or any(c is None for c in coefficients):
        return F.when(_any_missing(xs), fallback).otherwise(F.lit(None).cast("double"))
    total = F.lit(float(intercept))
    for j, (x, c) in enumerate(zip(xs, coefficients)):
        c = float(c)
        if means is None or stds is None:
            total = total + F.lit(c) * x
        else:
            s = stds[j]
            if s is None or s == 0:
                continue
            total = total + F.lit(c) * ((x - F.lit(float(means[j]))) / F.lit(float(s)))
    return F.when(_any_missing(xs), fallback).otherwise(total)


def forward(layers: list[dict], x: np.ndarray) -> np.ndarray:
    """Dense layers: activation(x @ W + b); ``relu`` or ``linear``."""
    h = x
    for layer in layers:
        h = h @ np.asarray(layer["weights"], dtype=float) + np.asarray(layer["bias"], dtype=float)
        if layer["activation"] == "relu":
            h = np.maximum(h, 0.0)
        elif layer["activation"] != "linear":
            raise ValueError(f"unknown activation {layer['activation']!r}")
    return h[:, 0]


def network_prediction(
    xs: Sequence[Column],
    layers: list[dict],
    means: Sequence[float] | None = None,
    stds: Sequence[float] | None = None,
) -> Column:
    """Forward pass of a dense network; NULL when an input is NULL or NaN.

    Inputs are standardised first when means and stds are given (std 0 gives 0).
    """
    layers_json = json.dumps(layers)
    mu = None if means is None else np.asarray([0.0 if m is None else m for m in means], dtype=float)
    sd = None if stds is None else np.asarray([0.0 if s is None else s for s in stds], dtype=float)

    def _net(*cols: pd.Series) -> pd.Series:
        net = json.loads(layers_json)
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        bad = np.isnan(x).any(axis=1)
        if mu is not None:
            safe = np.where(sd == 0.0, 1.0, sd)
            x = np.where(sd == 0.0, 0.0, (x - mu) / safe)
        x = np.where(np.isnan(x), 0.0, x)
        out = forward(net, x) if len(x) else np.zeros(0)
        return pd.Series(np.where(bad, np.nan, out)).astype("float64").where(~bad, None)

    return pandas_udf(_net, T.DoubleType())(*xs)
