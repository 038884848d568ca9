"""Find the few rows of a large table that may have a match, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that stand for the wanted keys.  They are broadcast as at most a million numbers of 64 bits.
FILTER_BITS = 1 << 26


def possible_matches(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` without nearly all of those whose ``on`` values don't occur in ``wanted``.

    No row with a match is lost, but a few others stay, as keys are compared by a short hash.  Only
    the keys of ``wanted`` are shuffled, and what is broadcast has a fixed greatest size.
    """
    bit = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    place = F.col("_bit") % 64
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
    words = wanted.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    return (rows.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6)).join(F.broadcast(words), "_word")
            .where(F.getbit("_bits", place.cast("int")) == 1).drop("_bit", "_word", "_bits"))


def matching(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``on`` values occur in ``wanted``, which is read twice."""
    return possible_matches(rows, wanted, on).join(wanted.select(*on), list(on), "left_semi")
