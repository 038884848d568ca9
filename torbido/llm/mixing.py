"""Mix document sources to target weights, dealt over output shards."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torbido.functions.hashing import uniform
from torbido.llm.texts import WHITE_SPACE, free_name
from torbido.workspace import materialize

#: Documents in a block, about.
BLOCK_DOCS = 256

#: Tasks that shuffle one output shard.
SHUFFLED_PARTS = 64

#: Stands for the edge of a source whose fitting documents are all drawn.
_NO_EDGE = 2**31 - 1


def word_count(text: Column) -> Column:
    """Words between white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``sizes``, with one row per source and its ``source_size``, and each source's ``target``.

    Sources by code point, null last, take ``weights`` in turn and divide ``share`` times the
    total by them.  No target exceeds ``most`` times its source; the excess goes to the others
    by weight.  So each target is min(most * size, weight * level), with one level for all:
    sources fill up in order of size per weight, and the level is set by those that don't.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))
    by_ratio = [F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    before = Window.orderBy(*by_ratio).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*by_ratio).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    level = (total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    open_ = weighed.withColumn("level", level).withColumn(
        "open", F.col("weight") * F.col("level") <= most * F.col("source_size"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    full = most * F.col("source_size").cast("double")
    return open_.withColumn("common", common).select(
        *sizes.columns,
        F.coalesce(F.least(full, F.col("weight") * F.col("common")), full).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's number of blocks to shards: one row per shard, one column per source.

    The shards are halved again and again.  At each node of this tree the left half gets its
    exact share of all blocks, drawn without replacement (multivariate hypergeometric), so
    shards hold equal numbers of blocks, up to one, and sources are mixed at random.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    rng = np.random.default_rng([seed, shards, int(quotas.sum())])
    n = int(round(quotas.sum() * left / shards))
    drawn = rng.multivariate_hypergeometric(quotas, n, method="marginals") if len(quotas) else quotas
    return np.vstack([split_quotas(drawn, left, 2 * seed + 1),
                      split_quotas(quotas - drawn, shards - left, 2 * seed + 2)])


def _fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Draw each document that still fits the gap of its source; a source's rows stand together."""
    nr, gap = None, 0.0
    for batch in batches:
        drawn = batch["drawn"].to_numpy(bool, copy=True)
        for i, (of, size, left) in enumerate(zip(batch["nr"], batch["size"], batch["gap"])):
            if of != nr:
                nr, gap = of, left
            if not drawn[i] and 0 < size <= gap:
                drawn[i] = True
                gap -= size
        yield batch.assign(drawn=drawn)


def _draw(sized: DataFrame, rests: list[float]) -> tuple[list[list[tuple[int, int, float]]], list[DataFrame]]:
    """Draw documents of each source ``nr`` until no other one fits what is left of ``rests[nr]`` words.

    Each round goes on in the source's later blocks, with the documents that fit the gap.  Whole
    blocks are drawn until one would pass the gap; ``_fill`` searches that one, the edge.  What
    it leaves is longer than the new gap, like all that was passed over before.

    Returns the rounds of each source, as (block before the first, edge, gap), and the
    rows of the edges with ``drawn``.
    """
    spark = sized.sparkSession
    rounds: list[list[tuple[int, int, float]]] = [[] for _ in rests]
    edges = []
    # Targets are rounded to whole words.
    gaps = [(nr, -1, rest + 0.5) for nr, rest in enumerate(rests)]
    while gaps := [g for g in gaps if g[2] >= 1]:
        fitting = sized.join(F.broadcast(spark.createDataFrame(gaps, "nr int, after int, gap double")), "nr").where(
            "block > after and size > 0 and size <= gap")
        so_far = F.sum("words").over(Window.partitionBy("nr").orderBy("block"))
        passed = (fitting.groupBy("nr", "block", "gap").agg(F.sum("size").alias("words"))
                  .withColumn("left", F.col("gap") - so_far + F.col("words")).where("left < words")
                  .groupBy("nr").agg(F.min(F.struct("block", "left")).alias("edge")).select("nr", "edge.*").collect())
        edge_of = {r["nr"]: r["block"] for r in passed}
        for nr, after, gap in gaps:
            rounds[nr].append((after, edge_of.get(nr, _NO_EDGE), gap))
        if not passed:
            break
        edge = sized.join(F.broadcast(spark.createDataFrame(
            [tuple(r) for r in passed], "nr int, block int, gap double")), ["nr", "block"])
        of_source = Window.partitionBy("nr")
        at_random = of_source.orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        fits = F.when(F.col("size") <= F.col("gap"), F.col("size"))
        edge = edge.withColumn("drawn", F.coalesce((fits > 0) & (F.sum(fits).over(at_random) <= F.col("gap")), F.lit(False)))
        edge = edge.withColumn("gap", F.col("gap") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).over(of_source))
        edge = edge.repartition("nr").sortWithinPartitions("nr", F.desc("size"), "order", "doc_id")
        edges.append(materialize(edge.mapInPandas(_fill, edge.schema), "mix-edges"))
        taken = dict(edges[-1].where("drawn").groupBy("nr").agg(F.sum("size")).collect())
        gaps = [(r["nr"], r["block"], r["left"] - taken.get(r["nr"], 0)) for r in passed]
    return rounds, edges


def mix_plan(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, shards: int = 16,
             seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, and which output shard each copy goes to.

    Returns doc_id, size, source, source_size, target, copies, taken (size * copies) and
    shards (one per copy) for each row of ``docs``.

    A target of t times its source takes every document floor(t) times; the rest is drawn.
    Hashes of the ids deal a source's documents to blocks in random order.  Whole blocks are
    drawn until one would pass the target.  In that one, documents are drawn in random order
    until one doesn't fit; then the longest that still fit fill the gap.  Later blocks fill what
    is left, until no other document of the source fits.  ``split_quotas`` deals the blocks
    drawn at first to the shards; documents of later blocks go to shards at random.

    Null, empty and blank texts have size 0 and are never taken.  Null sources form a source.
    Reruns agree, as all that is random comes from hashes of the id, or of the content of rows without
    one.  The driver holds one row per source.
    """
    return _plan(docs, weights, share, most, shards, seed, id_col, text_col, source_col).drop("content")


def _content(text_col: str, source_col: str) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.xxhash64(F.col(text_col), F.lit(0), F.col(source_col))


def _plan(docs: DataFrame, weights: list[float], share: float, most: float, shards: int, seed: int, id_col: str,
          text_col: str, source_col: str) -> DataFrame:
    """The result of :func:`mix_plan` with the hash of each row's ``content``."""
    named_by = F.coalesce(F.col("doc_id").cast("string"), F.col("content").cast("string"))
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        _content(text_col, source_col).alias("content")).withColumn("order", uniform(seed, "order", named_by)), "mix-sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (source_targets(sources, weights, share, most).withColumn("whole", whole.cast("int"))
               .orderBy(F.col("source").isNull(), "source").collect())
    rests = [s["target"] - s["whole"] * s["source_size"] for s in sources]
    named = docs.sparkSession.createDataFrame(
        [(nr, s["source"], s["blocks"]) for nr, s in enumerate(sources)], "nr int, of string, blocks long")
    sized = materialize(sized.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("of"))).select(
        "nr", "doc_id", "content", "source", "size", "order", F.floor(F.col("order") * F.col("blocks")).cast("int").alias("block")),
        "mix-blocks")
    rounds, edges = _draw(sized, rests)

    first = [min(r[0][1] + 1, s["blocks"]) if r else 0 for r, s in zip(rounds, sources)]
    quotas = np.array([s["whole"] * s["blocks"] + n for s, n in zip(sources, first)], np.int64)
    dealt = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    plans = docs.sparkSession.createDataFrame(
        [(nr, s["source_size"], s["target"], s["blocks"], s["whole"], first[nr], rounds[nr], dealt[:, nr].tolist())
         for nr, s in enumerate(sources)],
        "nr int, source_size long, target double, blocks long, whole int, first long, "
        "rounds array<struct<after:int,edge:int,gap:double>>, ends array<long>")

    block, size = F.col("block"), F.col("size")
    even = sized.join(F.broadcast(plans), "nr").where(~F.exists("rounds", lambda r: r["edge"] == block)).withColumn(
        "drawn", F.exists("rounds", lambda r: (r["after"] < block) & (block < r["edge"]) & (size <= r["gap"])))
    rows = reduce(DataFrame.unionByName, [
        even, *[e.drop("gap").join(F.broadcast(plans), "nr") for e in edges]])
    at_random = F.floor(uniform(seed, "shard", named_by) * shards).cast("int")
    shard_of_copy = F.transform(F.sequence(F.lit(0), F.col("whole")), lambda copy: F.when(
        (copy == F.col("whole")) & (block >= F.col("first")), at_random).otherwise(F.least(F.lit(shards - 1), F.size(
            F.filter("ends", lambda end: end <= copy * F.col("blocks") + block)))))
    copies = F.when(size > 0, F.col("whole") + F.col("drawn").cast("int")).otherwise(0)
    return rows.withColumn("copies", copies).select(
        "doc_id", "content", "size", "source", "source_size", "target", "copies", (size * F.col("copies")).alias("taken"),
        F.slice(shard_of_copy, 1, F.col("copies")).alias("shards"))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, shards: int = 16,
        seed: int = 42) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_plan`` takes it, columns as they are.

    Rows are dealt to the output shards and shuffled inside them, in SHUFFLED_PARTS parts each.  Rows that share an
    id, or have none, are planned one by one.  Only if id, text and source are all equal is each row taken as often
    as the one of them that the plan takes most.
    """
    key, content, copies, into, order = (free_name(docs, n) for n in ("key", "content", "copies", "into", "order"))
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key)
    plan = _plan(docs, weights, share, most, shards, seed, "doc_id", "text", "source").where("copies > 0")
    plan = plan.groupBy(name, F.col("content").alias(content)).agg(F.max_by("shards", "copies").alias(copies))
    return (docs.withColumns({key: name, content: _content("text", "source")}).join(plan, [key, content])
            .select("*", F.posexplode(copies).alias(order, into))
            .withColumn(order, F.xxhash64(F.lit(seed), key, content, order))
            .repartition(into, F.pmod(order, F.lit(SHUFFLED_PARTS))).sortWithinPartitions(into, order)
            .select(*docs.columns))
