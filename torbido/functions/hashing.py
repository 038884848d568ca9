"""Seeded pseudo-random numbers derived from row content.

A value computed from a hash of (salt, seed, key columns) is the same however
the data is partitioned or re-computed after a lost executor, unlike a
per-partition random generator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed, the salt and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def weighted_choice(u: Column, labels: list[str], weights: list[float]) -> Column:
    """Map a uniform number to a label with the given (normalised) weights."""
    total = float(sum(weights))
    expr = None
    upper = 0.0
    for label, w in zip(labels[:-1], weights[:-1]):
        upper += w / total
        expr = (F.when(u < F.lit(upper), F.lit(label)) if expr is None
                else expr.when(u < F.lit(upper), F.lit(label)))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)
