"""Regression error metrics as one Spark aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.functions.values import is_number


def metric_columns(label: str, prediction: str) -> dict[str, Column]:
    """Aggregate expressions: n, mse, rmse, mae, bias and r2 (1 - SSE/SST about the
    label mean, NULL when SST is 0).  Empty input gives n = 0 and NULLs."""
    y, p = F.col(label), F.col(prediction)
    e = p - y
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    mse = F.try_divide(sse, n.cast("double"))
    return {
        "n": n.cast("long"),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(e)),
        "bias": F.avg(e),
        "r2": F.when(sst > F.lit(0.0), F.lit(1.0) - F.try_divide(sse, sst)),
    }


def regression_metrics(df: DataFrame, label: str, prediction: str, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Metrics over rows whose label and prediction are numbers (not NULL, not NaN)."""
    valid = df.where(is_number(label) & is_number(prediction))
    cols = metric_columns(label, prediction)
    grouped = valid.groupBy(*by) if by else valid.groupBy()
    return grouped.agg(*[cols[n].alias(n) for n in names])
