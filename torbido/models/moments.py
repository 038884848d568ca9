"""Sufficient statistics of a linear regression, gathered in one Spark pass.

For features x (an array column) and a label y, each group contributes its
row count, means and population co-moments.  Groups combine exactly (the
parallel update of Chan, Golub and LeVeque), so per-fold statistics are enough
to fit and validate every candidate of a grid on every fold without touching
the data again.  Only (d + 1)^2 numbers per group reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    n: float
    mean: np.ndarray  # d + 1 means, label last
    comoment: np.ndarray  # (d + 1) x (d + 1) sums of centred cross products

    @property
    def d(self) -> int:
        return len(self.mean) - 1

    def __add__(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        com = self.comoment + other.comoment + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, com)


def empty(d: int) -> Moments:
    return Moments(0.0, np.zeros(d + 1), np.zeros((d + 1, d + 1)))


def gather(df: DataFrame, features_col: str, label_col: str, d: int, group_col: str | None = None) -> dict:
    """Moments per value of ``group_col`` (or one entry under ``None``).

    Raw sums of products are aggregated (one buffer each, pre-aggregated per
    task) and centred on the driver; inputs are expected on a standardised
    scale, where this loses no precision.
    """
    xs = [F.col(features_col)[j] for j in range(d)] + [F.col(label_col)]
    projected = df.select(*([F.col(group_col)] if group_col else []),
                          *[x.cast("double").alias(f"x{j}") for j, x in enumerate(xs)])
    cols = [F.col(f"x{j}") for j in range(d + 1)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [f(c).alias(f"{k}{j}") for j, c in enumerate(cols) for k, f in (("s", F.sum), ("lo", F.min), ("hi", F.max))]
    for j in range(d + 1):
        for k in range(j, d + 1):
            aggs.append(F.sum(cols[j] * cols[k]).alias(f"p{j}_{k}"))
    grouped = projected.groupBy(group_col) if group_col else projected.groupBy()
    out = {}
    for row in grouped.agg(*aggs).collect():
        n = float(row["n"])
        if n == 0:
            continue
        sums = np.array([row[f"s{j}"] or 0.0 for j in range(d + 1)], dtype=float)
        prods = np.zeros((d + 1, d + 1))
        for j in range(d + 1):
            for k in range(j, d + 1):
                prods[j, k] = prods[k, j] = row[f"p{j}_{k}"] or 0.0
        mean = sums / n
        comoment = prods - n * np.outer(mean, mean)
        for j in range(d + 1):
            if row[f"lo{j}"] == row[f"hi{j}"]:
                # Rounding must not make a constant column look variable.
                mean[j] = row[f"lo{j}"] or 0.0
                comoment[j, :] = comoment[:, j] = 0.0
        out[row[group_col] if group_col else None] = Moments(n, mean, comoment)
    return out
