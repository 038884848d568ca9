"""Feature vectors as ``array<double>`` columns: assemble, standardise, split.

Arrays stay JVM-side and columnar, and they can be saved, compared and read
by any engine, unlike ML vector columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.functions.hashing import uniform, weighted_choice

NAN = float("nan")


def assemble(df: DataFrame, features: Sequence[str], out: str = "features", invalid: str = "skip") -> DataFrame:
    """Pack feature columns into an array in the given order.

    ``invalid="skip"`` drops rows with a NULL or NaN feature; ``"keep"`` keeps
    every row and writes NULL features as NaN.  Other columns (the label
    included) are not checked.
    """
    if invalid not in ("skip", "keep"):
        raise ValueError("invalid must be 'skip' or 'keep'")
    cols = [F.col(f"`{f}`").cast("double") for f in features]
    if invalid == "skip":
        packed = df.withColumn(out, F.array(*cols))
        return packed.where(~has_missing(F.col(out)))
    return df.withColumn(out, F.array(*[F.coalesce(c, F.lit(NAN)) for c in cols]))


def has_missing(arr: Column) -> Column:
    """True when an array holds a NULL or NaN.

    One higher-order expression instead of a long OR chain: wide OR filters
    over pivoted columns make the optimizer's constraint inference very slow.
    """
    return F.exists(arr, lambda x: x.isNull() | F.isnan(x))


def fit_standardizer(df: DataFrame, features_col: str, size: int) -> tuple[list[float], list[float | None]]:
    """Mean and sample deviation of each array position, in one aggregation."""
    aggs = []
    for j in range(size):
        x = F.col(features_col)[j]
        aggs += [F.avg(x).alias(f"m{j}"), F.stddev_samp(x).alias(f"s{j}")]
    row = df.agg(*aggs).first()
    return [row[f"m{j}"] for j in range(size)], [row[f"s{j}"] for j in range(size)]


def standardized(features: Column, means: Sequence[float | None], stds: Sequence[float | None]) -> Column:
    """(x - mean) / std per position; 0 where std is 0 or undefined; NaN stays NaN."""
    out = []
    for j, (m, s) in enumerate(zip(means, stds)):
        x = features[j]
        if s is None or s == 0 or m is None or s != s:
            out.append(F.when(F.isnan(x), F.lit(NAN)).otherwise(F.lit(0.0)))
        else:
            out.append((x - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*out)


def split_column(seed: int, keys: Sequence[Column | str], weights=(0.8, 0.2), labels=("train", "test")) -> Column:
    """'train' or 'test' per row, from a seeded hash of the row's key."""
    return weighted_choice(uniform(seed, "split", *keys), list(labels), list(weights))


def fold_column(seed: int, keys: Sequence[Column | str], folds: int = 3) -> Column:
    """Fold number 0..folds-1 per row, from a seeded hash independent of the split."""
    return F.least(F.floor(uniform(seed, "fold", *keys) * F.lit(folds)), F.lit(folds - 1)).cast("int")
