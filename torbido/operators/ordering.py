"""Ordered computations per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task.  One machine may hold a third of all readings, and only 21 sensors
exist, so such windows would not scale.  Ordinals are counted over range partitions.
The other operators here cut each key's series into time buckets, work inside ``(key, bucket)`` partitions, and repair
the bucket edges with a small per-bucket summary table (one row per key and
bucket).  Results are exact.  The summary is joined back on the same struct
key that partitions the windows, so when adaptive execution does not turn the
join into a broadcast (the summary is too big), only the summary is shuffled;
the large side keeps the partitioning its window already gave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torbido.workspace import materialize

# Default bucket width for time-ordered work.
BUCKET_SECONDS = 3600


def _bucket(time_col: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(seconds * 1_000_000)).cast("long")


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _group_key(keys: Sequence[str]) -> Column:
    """One struct column standing for the grouping keys.

    Structs compare NULL fields as equal, so the key groups NULL with NULL in
    windows, aggregations and plain equi-joins alike.  Windows and the join
    back of a summary then share one hash partitioning, and the large side is
    not shuffled again for the join.
    """
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_"))


def sequence_number(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str] = (), out: str = "ordinal",
                    partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1..n by ``time_col`` then ``tiebreak``, NULLs first.

    Equal to ``row_number()`` over ``partitionBy(keys).orderBy(time, *tiebreak)``, without a task
    per key.  All rows are sorted over range partitions, which Spark cuts at sampled
    values, so tasks get equal shares however many rows a key or an hour has.  A row's
    number is its place in its partition, shifted by the key's rows in earlier ones.  The sorted rows are written
    once, so that both steps see the same partitions.
    """
    order = _asc([*keys, time_col, *tiebreak])
    ranges = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    # Spark's increasing ids have the partition in their upper bits and the row's place in the lower 33.
    placed = materialize(ranges.withColumn("_gk", _group_key(keys)).withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_at", 33)), "ordered-rows")
    parts = placed.groupBy("_gk", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_gk").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("_gk", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # A row per key and partition that has it: little more than there are keys.
    numbered = placed.join(materialize(shifts, "ordinal-shifts"), ["_gk", "_part"])
    return numbered.withColumn(out, F.col("_at") + F.col("_shift")).drop("_gk", "_part", "_at", "_shift")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add the previous row's ``carry`` columns within each key, ordered by ``order``.

    ``order[0]`` must be a non-NULL timestamp (filter NULL times first).  Inside
    a time bucket this is ``lag``; the first row of a bucket takes the last row
    of the nearest earlier non-empty bucket from a per-bucket summary.
    """
    return _bucketed_previous(df, keys, order, carry, prefix, bucket_seconds).drop("_gk", "_bk")


def _bucketed_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], prefix: str,
                       bucket_seconds: int) -> DataFrame:
    """:func:`with_previous` that keeps key and bucket, by which its result is partitioned."""
    keys, order, carry = list(keys), list(order), list(carry)
    time_col = order[0]
    tagged = df.withColumn("_gk", _group_key(keys)).withColumn("_bk", _bucket(time_col, bucket_seconds))
    last_of_bucket = tagged.groupBy("_gk", "_bk").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    prev_bucket = Window.partitionBy("_gk").orderBy("_bk")
    edges = last_of_bucket.select("_gk", "_bk", F.lag("_last").over(prev_bucket).alias("_edge"))

    local = Window.partitionBy("_gk", "_bk").orderBy(*_asc(order))
    lagged = tagged.withColumn("_first", F.lag(F.lit(1)).over(local).isNull())
    for c in carry:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(local))
    joined = lagged.join(edges, on=["_gk", "_bk"], how="left")
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col("_edge")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return joined.drop("_edge", "_first", *[f"_lag_{c}" for c in carry])


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: float,
    tiebreak: Sequence[str] = (),
    out: str = "session_start",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Tag each row with the start time of its gap-separated session.

    A session is a maximal run of a key's rows, in time order, whose
    consecutive times differ by at most ``max_gap_seconds``.  ``time_col``
    must be non-NULL.  A session may span many buckets: the start of the
    latest session begun before a bucket is carried in from the summary.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    prev = _bucketed_previous(df, keys, order, [time_col], "_prev_", bucket_seconds)
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"_prev_{time_col}"))
    flagged = prev.withColumn(
        "_start", F.when(F.col(f"_prev_{time_col}").isNull() | (gap > F.lit(int(max_gap_seconds * 1_000_000))), F.col(time_col))
    ).drop(f"_prev_{time_col}")

    per_bucket = flagged.groupBy("_gk", "_bk").agg(F.max("_start").alias("_bstart"))
    earlier = Window.partitionBy("_gk").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_gk", "_bk", F.max("_bstart").over(earlier).alias("_carry"))

    # A range frame, so that rows tied in the order share the start that one of them carries.
    running = Window.partitionBy("_gk", "_bk").orderBy(*_asc(order)).rangeBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("_local", F.max("_start").over(running))
    joined = local.join(carried, on=["_gk", "_bk"], how="left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_gk", "_bk", "_start", "_local", "_carry")


def trailing_blocks(
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    lookback: int,
    block_rows: int = 100_000,
) -> DataFrame:
    """Prepare exact "last k rows" windows over a dense sequence number.

    Rows are grouped in blocks of ``block_rows`` consecutive sequence numbers;
    the last ``lookback`` rows of each block are also copied into the next
    block with ``_halo`` set.  A window partitioned by ``(keys, _block)``,
    ordered by ``seq_col`` and looking back at most ``lookback`` rows then
    sees exactly the rows it would see over the whole key; drop halo rows
    afterwards.  Every task holds at most ``block_rows + lookback`` rows.
    """
    if lookback >= block_rows:
        raise ValueError("lookback must be smaller than block_rows")
    pos = F.col(seq_col) - F.lit(1)
    block = F.floor(pos / F.lit(block_rows)).cast("long")
    in_tail = (pos % F.lit(block_rows)) >= F.lit(block_rows - lookback)
    own = df.withColumn("_block", block).withColumn("_halo", F.lit(False))
    halo = df.where(in_tail).withColumn("_block", block + F.lit(1)).withColumn("_halo", F.lit(True))
    return own.unionByName(halo)


def max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    bucket_col: str,
) -> DataFrame:
    """Greatest ``value`` among rows strictly before each row in ``order``.

    One global order (no key), computed per ``bucket_col`` (a coarse, ordered
    prefix of the order, such as the arrival minute): a running maximum inside
    each bucket plus the maximum of all earlier buckets from a per-bucket
    summary.  NULL for the first row.
    """
    order = list(order)
    per_bucket = df.groupBy(bucket_col).agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(bucket_col, F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(bucket_col).orderBy(*_asc(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(inside))
    joined = local.join(carried, on=[bucket_col], how="left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_local", "_carry")
