"""Passages of evaluation texts inside training documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.llm.fm_index import FMIndex
from torbido.llm.texts import LOWER_ALPHANUMERIC, free_name, words
from torbido.workspace import materialize

#: Words of evaluation texts that are sent to the tasks at a time.
BLOCK_WORDS = 2_000_000

FOUND = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


@dataclass
class Phrases:
    """Distinct windows of evaluation items, by length, as numbers of their words."""

    vocabulary: dict[bytes, int]
    by_length: list[tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text, LOWER_ALPHANUMERIC)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners = found.setdefault(tuple(ids[i:i + window]), set())
                if item_id is not None:
                    owners.add(item_id)
        lengths = sorted({len(p) for p in found})
        groups = [[p for p in found if len(p) == n] for n in lengths]
        return cls(vocabulary, [(np.array(g), [sorted(found[p]) for p in g]) for g in groups])


def _search_shard(texts: list[bytes | None], phrases: Phrases) -> pd.DataFrame:
    """Index the texts of one shard and look all phrases up in it.

    Only stretches of words that occur in phrases, and are as long as the shortest
    phrase, enter the index.
    """
    shortest = min((p.shape[1] for p, _ in phrases.by_length), default=1)
    counts, pieces, places = [], [np.zeros(1, np.int64)], [(0, 0, 0)]
    size = 1
    for doc, text in enumerate(texts):
        w = words(text, LOWER_ALPHANUMERIC)
        counts.append(len(w))
        ids = np.fromiter((phrases.vocabulary.get(x, 0) for x in w), np.int64, len(w))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids > 0, [False]))))
        for a, b in edges.reshape(-1, 2):
            if b - a >= shortest:
                pieces += [ids[a:b], np.zeros(1, np.int64)]
                places.append((size, doc, a))
                size += b - a + 1
    spans: list[list[dict]] = [[] for _ in texts]
    owners: list[set[str]] = [set() for _ in texts]
    if size > 1:
        index = FMIndex(np.concatenate(pieces))
        starts, docs, offsets = np.array(places).T
        change = np.zeros(size + 1, np.int64)
        for phrase, items in phrases.by_length:
            low, high = index.search(phrase)
            hit = np.flatnonzero(high > low)
            n = high[hit] - low[hit]
            rows = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            at = index.locate(rows)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrase.shape[1], -1)
            doc = docs[np.searchsorted(starts, at, "right") - 1]
            for d, p in set(zip(doc.tolist(), np.repeat(hit, n).tolist())):
                owners[d].update(items[p])
        covered = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change) > 0)))).reshape(-1, 2)
        piece = np.searchsorted(starts, covered[:, 0], "right") - 1
        for (a, b), p in zip(covered.tolist(), piece.tolist()):
            shift = int(offsets[p] - starts[p])
            spans[docs[p]].append({"start": a + shift, "end": b + shift})
    return pd.DataFrame({"n_words": counts, "spans": spans, "item_ids": [sorted(o) for o in owners]})


def _blocks(items: DataFrame, id_col: str, text_col: str):
    """The evaluation items, in lists of about BLOCK_WORDS words."""
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or b"") // 6
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _merge_spans(found: list[Column]) -> Column:
    """Union of sorted, possibly overlapping spans of several searches."""
    start = F.array_sort(F.flatten(F.array(*[f["spans"] for f in found])))
    return F.aggregate(start, F.expr("cast(array() as array<struct<start:long,end:long>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(s))))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", into: str = "found") -> DataFrame:
    """``docs`` with a struct column: n_words, spans and item_ids of evaluation passages.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters.  An item
    is looked up as windows of ``window`` consecutive words, or as a whole if it is shorter.
    ``spans`` has the merged word ranges ``[start, end)`` to remove, ``item_ids`` the sorted
    ids of items with a window in the document.  Null and empty texts have no words and no
    spans.  Empty items match nothing; items without an id give spans but no id.

    Each task indexes the documents of an Arrow batch as one shard, so nothing is shuffled.
    Items go to the tasks in blocks of BLOCK_WORDS words; with more than one block, the
    documents are written between passes and the findings merged.
    """
    result = None
    for block in _blocks(items, item_id_col, item_text_col):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of(block, window))

        @F.pandas_udf(FOUND)
        def search(texts: pd.Series) -> pd.DataFrame:
            return _search_shard(list(texts), phrases.value)

        now = search(F.col(text_col).cast("binary"))
        if result is None:
            result = docs.withColumn(into, now)
            continue
        fresh = free_name(result, "fresh")
        result = materialize(result, "passages").withColumn(fresh, now)
        both = [F.col(into), F.col(fresh)]
        result = result.withColumn(into, F.struct(
            both[0]["n_words"].alias("n_words"), _merge_spans(both).alias("spans"),
            F.array_sort(F.array_union(*[f["item_ids"] for f in both])).alias("item_ids"))).drop(fresh)
    return result


def words_hit(found: Column) -> Column:
    """Words of the document inside any span."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column) -> Column:
    """True if evaluation passages make up at least a twentieth of the document's words."""
    return (words_hit(found) > 0) & (20 * words_hit(found) >= found["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their columns as they are."""
    into = free_name(docs, "found")
    return find_passages(docs, items, window, into=into).where(~is_contaminated(F.col(into))).drop(into)
