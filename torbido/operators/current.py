"""Current state of readings: the latest version of every reading id.

Readings can be stored several times: exact copies, and corrected versions
with the same id, a different value and a later update time.  The current
version of an id is the greatest under (update time, creation time, value),
NULL counting as oldest (and NaN as the greatest value).  Taking that maximum
is associative and commutative, so merging batches in any order, or merging
the same batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.operators.matching import matching, possible_matches
from torbido.schema import READING_FIELDS, ROLES, Roles
from torbido.sources.versions import newest_version, publish, read_version, read_versions
from torbido.workspace import materialize

_VERSION_ORDER = ("updatedAt", "createdAt", "valore")


def _version(roles: Roles) -> Column:
    """A row's fields without its id, as a struct of which the current version is the greatest."""
    rest = [c for c in READING_FIELDS if c not in (roles.id, *_VERSION_ORDER)]
    return F.struct(*[F.col(c) for c in (*_VERSION_ORDER, *rest)])


def latest_versions(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """One row per non-NULL id: its current version, all fields as stored.

    ``max`` over a struct compares fields left to right with NULL lowest; it
    is pre-aggregated in each task before the shuffle by id.
    """
    best = df.where(F.col(roles.id).isNotNull()).groupBy(roles.id).agg(F.max(_version(roles)).alias("_v"))
    return best.select(roles.id, *[F.col(f"_v.{c}").alias(c) for c in READING_FIELDS if c != roles.id])


def merge_current(current: DataFrame, updates: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Merge new readings into a current-state table by id.

    New ids are inserted and older versions replaced; re-applying the same
    updates changes nothing.
    """
    cols = list(READING_FIELDS)
    return latest_versions(current.select(*cols).unionByName(updates.select(*cols)), roles)


def machine_readings(df: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Readings with the machine id lower-cased; rows without a machine dropped."""
    return df.where(F.col(roles.machine).isNotNull()).withColumn(roles.machine, F.lower(F.col(roles.machine)))


#: Merges after which the whole table is written, so that readers need not go further back.
FULL_EVERY = 20


def merge_into_table(updates: DataFrame, table_root: str, roles: Roles = ROLES, unique: bool = False) -> None:
    """Merge ``updates`` into the current-state table kept under ``table_root``.

    A merge writes only the updates' own latest rows; the rest of the table is neither read nor
    written.  Readers take the latest version of each id over all merges (see
    :func:`read_current_table`).  Every FULL_EVERY merges the whole table is written as one.
    Nothing is changed in place, and an interrupted merge leaves the table as it was.
    ``unique`` says that ``updates`` has one row per id already.
    """
    spark, root = updates.sparkSession, table_root.rstrip("/")
    newest = newest_version(spark, f"{root}/merges")
    number = 0 if newest is None else newest + 1
    rows = updates.select(*READING_FIELDS)
    publish(rows if unique else latest_versions(rows, roles), f"{root}/merges", number)
    if number % FULL_EVERY == FULL_EVERY - 1:
        publish(read_current_table(spark, root, roles), f"{root}/full", number)


def _stored_versions(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The rows of all merges since the whole table was last written, and of that; None if there are none."""
    root = table_root.rstrip("/")
    full = newest_version(spark, f"{root}/full")
    parts = [read_versions(spark, f"{root}/merges", -1 if full is None else full)]
    if full is not None:
        parts.append(read_version(spark, f"{root}/full", full))
    found = [p.select(*READING_FIELDS) for p in parts if p is not None]
    return reduce(DataFrame.unionByName, found) if found else None


def read_current_table(spark: SparkSession, table_root: str, roles: Roles = ROLES,
                       pick: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per reading id: its latest version among all merges.

    ``pick`` chooses among all stored versions; only ids of which it takes any are returned, so the
    rest of the table is filtered out before it is shuffled and compared.
    """
    stored = _stored_versions(spark, table_root)
    if stored is None:
        raise LookupError(f"nothing was merged into {table_root}")
    if pick is not None:
        stored = matching(stored, materialize(pick(stored).select(roles.id), "picked-ids"), [roles.id])
    return latest_versions(stored, roles)


def updated_versions(updates: DataFrame, table_root: str, roles: Roles = ROLES) -> DataFrame:
    """The ids whose current version a merge of ``updates`` would change: ``now`` with it, and ``before``.

    Both are structs of a reading's other fields; ``before`` is null for new ids.  Of the table, only
    rows whose id may be among the updates are shuffled.
    """
    updates = updates.select(*READING_FIELDS).where(F.col(roles.id).isNotNull())
    rows, stored = updates.withColumn("_stored", F.lit(False)), _stored_versions(updates.sparkSession, table_root)
    if stored is not None:
        rows = rows.unionByName(possible_matches(stored, updates, [roles.id]).withColumn("_stored", F.lit(True)))
    version = _version(roles)
    return (rows.groupBy(roles.id).agg(F.max(version).alias("now"), F.max(F.when(F.col("_stored"), version)).alias("before"))
            .where(~F.col("now").eqNullSafe(F.col("before"))))
