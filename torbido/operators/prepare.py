"""Preparation of readings for training: filter, sample, clean, number, pivot.

These are the steps that turn a long table of readings (one row per sensor
measurement) into wide observations (one column per sensor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torbido.functions.hashing import uniform
from torbido.operators.ordering import sequence_number
from torbido.schema import ROLES, Roles


def keep_sensors(df: DataFrame, names: Sequence[str], roles: Roles = ROLES) -> DataFrame:
    """Readings whose sensor name equals one of ``names`` exactly (NULL names drop out)."""
    return df.where(F.col(roles.sensor).isin(list(names)))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample without replacement: each row, copies included, kept with
    probability ``fraction``.  A fraction of 1 returns the input unchanged.

    Spark seeds its generator per input partition, so the same input files and
    settings give the same rows, and a re-run task draws the same rows again.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_by_key(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose seeded hash of ``keys`` falls below ``fraction``.

    The same rows are kept however the input is partitioned or re-read, and a
    key is kept or dropped as a whole (all copies together).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 1.0:
        return df
    return df.where(uniform(seed, "sample", *keys) < F.lit(float(fraction)))


def drop_empty(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is NULL (NaN counting as empty)."""
    return df.dropna(how="all")


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str] = (),
    roles: Roles = ROLES,
    out: str = "ordinal",
) -> DataFrame:
    """Number each sensor's readings 1..n in time order, per optional ``keys``.

    Order: time ascending with NULL times first, ties by id, value, then
    update time, NULLs first.  Copies of a row get separate numbers.  This
    position is what aligns sensors into rows.
    """
    return sequence_number(
        df,
        keys=[*keys, roles.sensor],
        time_col=roles.time,
        tiebreak=[roles.id, roles.value, roles.updated],
        out=out,
    )


def to_wide(
    numbered: DataFrame,
    sensors: Sequence[str],
    aliases: dict[str, str],
    keys: Sequence[str] = (),
    roles: Roles = ROLES,
    ordinal: str = "ordinal",
) -> DataFrame:
    """Pivot numbered readings to one row per (keys, ordinal), one column per sensor.

    A cell holds the value of that sensor's reading at that position (NaN kept),
    NULL past the end of a shorter series.  One conditional maximum per sensor
    groups, and shuffles, the readings once; ``pivot`` would do so twice.
    """
    sensors = list(sensors)
    cells = [F.max(F.when(F.col(roles.sensor) == s, F.col(roles.value).cast("double"))).alias(aliases[s]) for s in sensors]
    return (numbered.where(F.col(roles.sensor).isin(sensors))
            .groupBy(*keys, F.col(ordinal).cast("long").alias(ordinal)).agg(*cells))


def repeated_rows(df: DataFrame, columns: Sequence[str], count_col: str = "n", min_count: int = 2) -> DataFrame:
    """One copy of each row seen at least ``min_count`` times, with its count.

    Rows are compared on ``columns`` with NULL equal to NULL and NaN to NaN.
    Counting is pre-aggregated before the shuffle, so a row repeated millions
    of times (a stopped machine) costs no more than a rare one.
    """
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where(F.col(count_col) >= F.lit(min_count))


def distinct_rows(df: DataFrame, columns: Sequence[str], count_col: str = "n") -> DataFrame:
    """Each distinct row once, with the number of rows holding it."""
    return repeated_rows(df, columns, count_col=count_col, min_count=1)


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL count, mean, sample deviation, min and max of each column, in one pass.

    NaN counts as a value: it makes mean and deviation NaN and is the maximum.
    One row per column, in the given order.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("non_null"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return stats.select(F.inline(rows))
