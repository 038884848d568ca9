"""Hard negatives for contrastive training: rows of another label that score just below a positive."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torbido.workspace import materialize, new_run_dir

#: Segments per vector, from coarse to fine; each level narrows the bounds of the one before.
LEVELS = (4, 16)

#: Anchors that are broadcast at a time, and the rows and anchors that a task compares at a time.
ANCHOR_BLOCK = 4096
_ROWS, _ANCHORS = 2048, 512

#: Sums below this are exact in double precision.
_EXACT = float(1 << 53)


def whole_numbers(vector: Column, scale: float = 256.0) -> Column:
    """The vector times ``scale``, rounded down, so that scores are exact; null if a component isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("long")))


def _segments(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean times the root of its length, and the length of what deviates from the mean.

    The product of two segments is the product of the first numbers, plus or minus at
    most the product of the second ones.
    """
    cuts = np.unique(np.linspace(0, x.shape[1], count + 1).astype(int)[:-1])
    lengths = np.diff(np.append(cuts, x.shape[1]))
    means = np.add.reduceat(x, cuts, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(x * x, cuts, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0) * (1 + 1e-9)) + 1e-6


class _Vectors:
    """Vectors with their segment summaries, ready to be cut to some of the rows."""

    def __init__(self, x: np.ndarray, levels=None):
        self.x = x
        self.levels = [_segments(x.astype(np.float64), n) for n in LEVELS] if levels is None else levels

    def __getitem__(self, rows) -> _Vectors:
        return _Vectors(self.x[rows], [(m[rows], d[rows]) for m, d in self.levels])


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; by doubles, which are far faster, wherever these are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _candidates(anchors: _Vectors, rows: _Vectors, low: np.ndarray, high: np.ndarray):
    """Anchors and rows left by the filter, and their scores.

    A pair is left out if its bounds prove that its score isn't between ``low`` and ``high`` of
    its anchor.  Each level of segments looks only at what the one before has left.
    """
    a, r = np.arange(len(anchors.x)), np.arange(len(rows.x))
    for level in range(len(LEVELS)):
        (am, ad), (rm, rd) = anchors.levels[level], rows.levels[level]
        middle, spread = am[a] @ rm[r].T, ad[a] @ rd[r].T
        slack = 1e-9 * (np.abs(middle) + spread) + 1e-3
        left = (middle + spread + slack >= low[a, None]) & (middle - spread - slack <= high[a, None])
        a, r = a[left.any(axis=1)], r[left.any(axis=0)]
        if not len(a) or not len(r):
            return a, r, np.zeros((len(a), len(r)), np.int64)
    return a, r, _products(anchors.x[a], rows.x[r])


class _Best:
    """The ``k`` best rows seen so far of each of many searches: highest score, then lowest id."""

    def __init__(self, searches: int, k: int, low: np.ndarray):
        self.k, self.low = k, low.astype(np.float64)
        self.found = pd.DataFrame({"search": np.zeros(0, np.int64), "id": np.zeros(0, np.int64),
                                   "score": np.zeros(0, np.int64)})

    def add(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """``scores`` has a row per search and a column per id; ``allowed`` says which of them count."""
        allowed = allowed & (scores >= self.low[searches, None])
        if scores.shape[1] > self.k:
            kept = np.where(allowed, scores.astype(np.float64), -np.inf)
            least = np.partition(kept, -self.k, axis=1)[:, -self.k]
            allowed &= kept >= least[:, None]
        i, j = np.nonzero(allowed)
        if len(i):
            new = pd.DataFrame({"search": searches[i], "id": ids[j], "score": scores[i, j]})
            both = pd.concat([self.found, new], ignore_index=True)
            both = both.iloc[np.lexsort((both["id"], -both["score"], both["search"]))]
            place = both.groupby("search").cumcount()
            self.found = both[place < self.k]
            last = both[place == self.k - 1]
            self.low[last["search"].to_numpy()] = last["score"].to_numpy()


def _tiles(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, _Vectors]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.iloc[start:start + _ROWS]
            yield part["id"].to_numpy(), part["label"].to_numpy(), _Vectors(_matrix(part["vector"], width))


def _best_positives(rows: DataFrame, anchors: pd.DataFrame, width: int, k: int) -> DataFrame:
    """``(anchor_id, id, score)``: the first ``k`` other rows of each anchor's label."""
    shipped = rows.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), _Vectors(_matrix(anchors["vector"], width))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor_ids, anchor_labels, vectors = shipped.value
        best = _Best(len(anchor_ids), k, np.full(len(anchor_ids), -np.inf))
        high = np.full(len(anchor_ids), np.inf)
        for ids, labels, tile in _tiles(batches, width):
            for label in np.intersect1d(labels, anchor_labels):
                mine, theirs = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
                for start in range(0, len(mine), _ANCHORS):
                    some = mine[start:start + _ANCHORS]
                    a, r, scores = _candidates(vectors[some], tile[theirs], best.low[some], high[some])
                    near = ids[theirs[r]]
                    best.add(some[a], near, scores, anchor_ids[some[a], None] != near)
        yield best.found.assign(anchor_id=anchor_ids[best.found["search"]])[["anchor_id", "id", "score"]]

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    return (rows.mapInPandas(search, "anchor_id long, id long, score long")
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place"))


def _best_negatives(rows: DataFrame, anchors: pd.DataFrame, positives: pd.DataFrame, width: int, k: int,
                    low: tuple[int, int], high: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows of another label in the score range of each positive, ranked from 1."""
    # Exact integer limits of the scores; a range without a score has its low end above its high end.
    scores = positives["score"].astype(object)
    positives = positives.assign(low=[-(-s * low[0] // low[1]) for s in scores],
                                 high=[s * high[0] // high[1] for s in scores])
    positives = positives[positives["low"] <= positives["high"]].sort_values(["anchor_id", "id"], ignore_index=True)
    positives["turn"] = positives.groupby("anchor_id").cumcount()
    anchors = anchors.sort_values("id", ignore_index=True)
    at = np.searchsorted(anchors["id"], positives["anchor_id"])
    shipped = rows.sparkSession.sparkContext.broadcast(
        (anchors["label"].to_numpy(), _Vectors(_matrix(anchors["vector"], width)), positives, at))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor_labels, vectors, positives, at = shipped.value
        lows, highs = positives["low"].to_numpy(np.float64), positives["high"].to_numpy(np.float64)
        best = _Best(len(positives), k, lows)
        #: One search per anchor in each turn, so that the scores of a tile serve all turns.
        turns = [np.flatnonzero(positives["turn"] == t) for t in range(positives["turn"].max() + 1)] if len(at) else []
        high = np.full(len(anchor_labels), -np.inf)
        np.maximum.at(high, at, highs)
        for ids, labels, tile in _tiles(batches, width):
            low = np.full(len(anchor_labels), np.inf)
            np.minimum.at(low, at, best.low)
            for start in range(0, len(anchor_labels), _ANCHORS):
                some = np.arange(start, min(start + _ANCHORS, len(anchor_labels)))
                a, r, scores = _candidates(vectors[some], tile, low[some], high[some])
                row_of = np.full(len(anchor_labels), -1)
                row_of[some[a]] = np.arange(len(a))
                for turn in turns:
                    searches = turn[row_of[at[turn]] >= 0]
                    if len(searches) and len(r):
                        mine = scores[row_of[at[searches]]]
                        best.add(searches, ids[r], mine, (mine <= highs[searches, None])
                                 & (anchor_labels[at[searches], None] != labels[r]))
        of = positives.iloc[best.found["search"]]
        yield pd.DataFrame({"anchor_id": of["anchor_id"].to_numpy(), "positive_id": of["id"].to_numpy(),
                            "positive_score": of["score"].to_numpy(), "negative_id": best.found["id"].to_numpy(),
                            "negative_score": best.found["score"].to_numpy()})

    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return rows.mapInPandas(search, schema).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: tuple[int, int] = (1, 2), high: tuple[int, int] = (19, 20), id_col: str = "vec_id",
                        vector_col: str = "vector", label_col: str = "label",
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Negatives that are hard, but not so close that they may be positives without the label.

    The score of two rows is the inner product of their vectors of whole numbers (see
    :func:`whole_numbers`); higher scores come first, ties by id.  Each row that ``is_anchor``
    gets its first ``positives`` other rows of the same label.  For each of these it gets the first
    ``negatives`` rows of another label that score from ``low`` to ``high`` times as much (both fractions).

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component take no part.  Of rows that share an id the
    one with the least label and vector counts.  Shorter vectors count as ending in zeros.

    Anchors are compared with all rows, a bounded block of them at a time: the block is broadcast and no vector
    is shuffled for it.  Means and deviations of vector segments rule out most rows that can't reach the best
    so far, first by few long segments and then by more short ones; only the rest is scored.
    """
    vector = F.col(vector_col).cast("array<long>")
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    least = F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("anchor")))
    rows = materialize(rows.where(usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(least.alias("r"))
                       .select("id", "r.*"), "vectors")
    anchors = rows.where("anchor")
    width, count = rows.agg(F.max(F.size("vector")), F.count(F.when(F.col("anchor"), 1))).first()
    blocks = -(-count // anchor_block)
    out = os.path.join(new_run_dir(rows.sparkSession, "hard-negatives"), "found")
    rows = rows.select("id", "label", "vector")
    for block in range(max(blocks, 1)):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block).select(
            "id", "label", "vector").toPandas()
        near = _best_positives(rows, some, max(width or 0, 1), positives).toPandas()
        _best_negatives(rows, some, near, max(width or 0, 1), negatives, low, high).write.mode("append").parquet(out)
    return rows.sparkSession.read.parquet(out).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
