"""Stable assignment of rows to output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torbido.llm.texts import free_name

#: Slots are numbered in this many parts per shard, so that no task sorts a whole shard.
PARTS = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a key by jump consistent hashing (Lamping and Veach, 2014).

    From bucket b the key jumps to floor((b + 1) / r), where r in (0, 1] is random but
    fixed by the key and b; its last bucket below ``shards`` is its shard.  With
    more shards the jumps are the same, so a key either stays or moves to a new shard.
    """
    jumped = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next")),
        lambda s, _: F.when(s["next"] >= shards, s).otherwise(F.struct(
            s["next"].alias("at"),
            F.floor((s["next"] + 1) / ((F.shiftrightunsigned(F.xxhash64(key, s["next"]), 11) + 1) / F.lit(2.0**53)))
            .alias("next"))),
    )
    return jumped["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... in each shard).

    Only the key and the number of shards decide the shard; rows with equal keys or
    without one share a shard.  Columns of ``docs`` that are named shard or slot are replaced.
    Slots follow a hash of the key.  To number them, each shard is cut into PARTS by that
    hash, parts are counted from the key column alone, and rows are numbered inside a part.
    Copies of one key share a part.
    """
    docs = docs.drop("shard", "slot")
    part, first = free_name(docs, "part"), free_name(docs, "first_slot")

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"shard": jump_hash(F.col(id_col), shards),
                               part: F.pmod(F.xxhash64(F.lit("slot"), F.col(id_col)), F.lit(PARTS)).cast("int")})

    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed(docs.select(id_col)).groupBy("shard", part).count()
               .select("shard", part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)))
    inside = Window.partitionBy("shard", part).orderBy(F.xxhash64(id_col), id_col)
    return (placed(docs).withColumn("slot", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", part])
            .withColumn("slot", (F.col("slot") + F.col(first)).cast("long"))
            .select(*docs.columns, "shard", "slot"))
