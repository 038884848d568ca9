"""A running snapshot of sensor values: one wide row per key (or one overall).

For each listed sensor the snapshot holds one value picked from the readings
seen so far:

* ``"first"`` -- the first non-NULL value to arrive (arrival order); once
  every sensor is filled the row never changes;
* ``"earliest"`` / ``"latest"`` -- the value with the earliest / latest
  measurement time, ties to the earlier / later arrival, among readings with
  both a value and a time.  Out-of-order and late readings are handled.

All picks are ``min_by`` / ``max_by`` aggregates, so the same function serves
batch tables and streaming aggregation, and the state is one row per key.
Streams reject ``pivot``; conditional aggregates do the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.schema import ROLES, Roles

PICKS = ("first", "earliest", "latest")


def pick_value(sensor: str, how: str, arrival: Column, roles: Roles = ROLES) -> Column:
    """Aggregate picking one sensor's value (see module docs)."""
    hit = F.col(roles.sensor) == F.lit(sensor)
    value = F.col(roles.value)
    if how == "first":
        return F.min_by(value, F.when(hit & value.isNotNull(), arrival))
    timed = hit & value.isNotNull() & F.col(roles.time).isNotNull()
    order = F.when(timed, F.struct(F.col(roles.time).alias("t"), arrival.alias("a")))
    if how == "earliest":
        return F.min_by(value, order)
    if how == "latest":
        return F.max_by(value, order)
    raise ValueError(f"pick must be one of {PICKS}")


def sensor_snapshot(
    readings: DataFrame,
    sensors: Sequence[str],
    aliases: dict[str, str],
    arrival: Column,
    keys: Sequence[str] = (),
    pick: str = "first",
    roles: Roles = ROLES,
) -> DataFrame:
    """One row per key value (NULL keys dropped), or one row without keys."""
    df = readings
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    aggs = [pick_value(s, pick, arrival, roles).alias(aliases[s]) for s in sensors]
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)
