"""The latest value of each sensor that is held per machine, carried from batch to batch.

A held value is a struct that begins with its measurement time and its place in
arrival order.  The greatest struct is therefore the value to hold: a late message
replaces a value only if it was not measured earlier.  Maxima can be merged in any
order and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torbido.schema import ROLES

M, S, TM, V = ROLES.machine, ROLES.sensor, ROLES.time, ROLES.value
_ARRIVAL = ("timestamp", "partition", "offset")


def _reported(sensor: str) -> Column:
    """The record as a value to hold for ``sensor``, NULL if it is none."""
    usable = (F.col(S) == sensor) & F.col(V).isNotNull() & F.col(TM).isNotNull()
    return F.when(usable, F.struct(F.col(TM).alias("measured_at"), *_ARRIVAL, F.col(V).alias("value")))


def held_values(records: DataFrame, aliases: dict[str, str], before: DataFrame | None = None) -> DataFrame:
    """One row per machine of ``records`` and of ``before``, with the value held for each sensor.

    ``aliases`` maps sensor names to columns; ``before`` is an earlier result.
    """
    held = (records.where(F.col(M).isNotNull()).groupBy(M)
            .agg(*[F.max(_reported(s)).alias(a) for s, a in aliases.items()]))
    return held if before is None else merge_held(before, held)


def merge_held(before: DataFrame, held: DataFrame) -> DataFrame:
    """Two results of :func:`held_values` as one."""
    return before.unionByName(held).groupBy(M).agg(*[F.max(a).alias(a) for a in held.columns if a != M])


def held_after_each(records: DataFrame, aliases: dict[str, str], before: DataFrame | None = None,
                    keep: Sequence[str] = _ARRIVAL, bucket_seconds: int = 3600) -> DataFrame:
    """Each record that changed what its machine holds, with all values held after it.

    The maximum so far runs inside (machine, arrival bucket); what earlier buckets and
    ``before`` hold is joined to it, so a busy machine is spread over many tasks.
    """
    columns, place = list(aliases.values()), list(dict.fromkeys([*keep, *_ARRIVAL]))
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    usable = F.col(M).isNotNull() & F.col(S).isin(list(aliases)) & F.col(V).isNotNull() & F.col(TM).isNotNull()
    reported = records.where(usable).select(
        *place, M, S, TM, bucket.alias("_bucket"), *[_reported(s).alias(a) for s, a in aliases.items()])

    buckets = reported.groupBy(M, "_bucket").agg(*[F.max(a).alias(a) for a in columns])
    if before is not None:
        buckets = buckets.unionByName(before.select(M, F.lit(-(2**63)).alias("_bucket"), *columns))
    earlier = Window.partitionBy(M).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(M, "_bucket", *[F.max(a).over(earlier).alias(f"_carried_{a}") for a in columns])

    so_far = Window.partitionBy(M, "_bucket").orderBy(*_ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    running = reported.select(*place, M, S, TM, "_bucket", *[F.max(a).over(so_far).alias(a) for a in columns])
    held = {a: F.greatest(a, f"_carried_{a}") for a in columns}
    changed = F.coalesce(*[F.when(F.col(S) == s, held[a]["measured_at"] == F.col(TM)) for s, a in aliases.items()])
    return (running.join(carried, [M, "_bucket"], "left").where(changed)
            .select(*keep, M, TM, *[held[a]["value"].alias(a) for a in columns]))
