"""Passages that occur more than once in a corpus, found by hashes of their words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.llm.texts import words

#: Words of a minimiser, the phrase at which a suffix is retained.
PHRASE = 8

#: Words that a task handles at a time.
PIECE_WORDS = 500_000

#: Suffixes with one minimiser that are compared in one task.
MOST_SUFFIXES = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 24) - 1)
_SPACE = re.compile(rb"\s")


def _range_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of each range of ``length`` words, from the hashes of the words."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * np.cumprod(np.full(len(h), _BASE)))))
    x = (sums[length:] - sums[:-length]) * np.cumprod(np.full(len(h) - length + 1, _BACK))
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:])


def _retained(texts: list[bytes | None], least: int) -> tuple[np.ndarray, ...] | None:
    """Suffixes retained in some texts: text, first and last passage start, minimiser; and all passage hashes.

    A passage of ``least`` words belongs to its smallest phrase.  Passages of one phrase start
    at consecutive words, so a suffix stands for the passages that extend it to the left and right.
    """
    split = [words(t) for t in texts]
    sizes = np.array([len(w) for w in split])
    if sizes.sum() < least:
        return None
    h = np.fromiter((xxhash.xxh3_64_intdigest(x) for w in split for x in w), np.uint64, sizes.sum())
    phrases = _range_hashes(h, PHRASE)
    place = np.arange(len(phrases), dtype=np.uint64)
    at = (_smallest((phrases & ~_PLACE) | place, least - PHRASE + 1) & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[:len(at)] == text[least - 1:]
    first = np.flatnonzero(inside & np.concatenate(([True], (np.diff(at) != 0) | ~inside[:-1])))
    last = np.flatnonzero(inside & np.concatenate(((np.diff(at) != 0) | ~inside[1:], [True])))
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return text[first], first, last + 1, begins[text[first]], phrases[at[first]], _range_hashes(h, least)


def _parts(text: bytes | None, least: int) -> Iterator[tuple[bytes | None, int]]:
    """A text, cut if it is long, with the number of words before each part.

    Parts overlap by ``least`` - 1 words, so each passage lies in exactly one of them.
    """
    begin, before, size = 0, 0, 6 * PIECE_WORDS
    while text and (end := _SPACE.search(text, begin + size)):
        part = text[begin:end.start()]
        ending = part.rsplit(None, least - 1)
        if len(ending) < least:
            size *= 2
            continue
        yield part, before
        before += len(part.split()) - least + 1
        begin += len(ending[0])
    yield text[begin:] if begin else text, before


def _pieces(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, list[bytes | None], np.ndarray]]:
    """Ids, texts or parts of them, and the words before each part, for about PIECE_WORDS words at a time."""
    for batch in batches:
        ids, rows, texts, before, size = batch.column(0).to_numpy(zero_copy_only=False), [], [], [], 0
        for row, text in enumerate(batch.column(1)):
            for part, n in _parts(text.as_py(), least):
                rows.append(row)
                texts.append(part)
                before.append(n)
                size += len(part or b"")
                if size > 6 * PIECE_WORDS:
                    yield ids[rows], texts, np.array(before)
                    rows, texts, before, size = [], [], [], 0
        if texts:
            yield ids[rows], texts, np.array(before)


SUFFIXES = "minimiser long, doc_id long, start int, passages binary"


def _suffixes(docs: DataFrame, least: int, skipped: np.ndarray | None = None, only: np.ndarray | None = None) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, before in _pieces(batches, least):
            found = _retained(texts, least)
            if found is None:
                continue
            text, first, end, begin, minimiser, hashes = found
            keep = np.ones(len(text), bool)
            if skipped is not None:
                keep &= ~np.isin(minimiser.view(np.int64), skipped)
            if only is not None:
                keep &= np.isin(minimiser.view(np.int64), only)
            text, first, end, begin, minimiser = (x[keep] for x in (text, first, end, begin, minimiser))
            n = end - first
            offsets = np.concatenate(([0], np.cumsum(n)))
            rows = np.repeat(first - offsets[:-1], n) + np.arange(offsets[-1])
            data = hashes[rows].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            yield pa.RecordBatch.from_arrays([
                pa.array(minimiser.view(np.int64)), pa.array(ids[text].astype(np.int64)),
                pa.array((first - begin + before[text]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(n), [
                    None, pa.py_buffer((6 * offsets).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]),
            ], names=["minimiser", "doc_id", "start", "passages"])

    return docs.mapInArrow(emit, SUFFIXES)


REPEATS = "doc_id long, start long, end long, later boolean, first_id long"


def _passages(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of some suffixes: hash (with the minimiser mixed in), document and first word."""
    n = rows["passages"].map(len).to_numpy() // 6
    data = np.zeros((n.sum(), 8), np.uint8)
    data[:, :6] = np.frombuffer(b"".join(rows["passages"]), np.uint8).reshape(-1, 6)
    own = np.repeat(rows["minimiser"].to_numpy().astype(np.int64).view(np.uint64), n)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return (data.view("<u8").ravel() * _BASE + own * _MIX, np.repeat(rows["doc_id"].to_numpy(), n),
            np.repeat(rows["start"].to_numpy(), n) + step)


def _compare_neighbours(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Sort passages by content; those equal to a neighbour are repeated.  Joins adjacent ones."""
    h, doc, start = _passages(rows)
    order = np.lexsort((start, doc, h))
    h, doc, start = h[order], doc[order], start[order]
    new = np.concatenate(([True], h[1:] != h[:-1]))
    again = ~new & np.concatenate(([False], (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])))
    h, doc, start, new = h[~again], doc[~again], start[~again], new[~again]
    repeated = ~(new & np.append(new[1:], True))
    first_id = doc[np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))]
    doc, start, later, first_id = doc[repeated], start[repeated], ~new[repeated], first_id[repeated]
    order = np.lexsort((start, doc))
    doc, start, later, first_id = doc[order], start[order], later[order], first_id[order]
    cut = np.ones(len(doc) + 1, bool)
    cut[1:-1] = ((np.diff(doc) != 0) | (np.diff(start) != 1) | (later[1:] != later[:-1]) | (np.diff(first_id) != 0))
    a, b = np.flatnonzero(cut[:-1]), np.flatnonzero(cut[1:])
    return pd.DataFrame({"doc_id": doc[a], "start": start[a], "end": start[b] + least, "later": later[a],
                         "first_id": first_id[a]})


def _merged(spans: Column) -> Column:
    """Union of word ranges, sorted."""
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start:long,end:long>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(s))))


def repeated_passages(docs: DataFrame, least: int = 50, most_suffixes: int = MOST_SUFFIXES,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a passage of ``least`` or more words that also occurs elsewhere.

    Returns doc_id, spans (word ranges ``[start, end)`` of all such passages, merged),
    later_spans (those without the first occurrence of each passage, by doc_id and position:
    what to cut to keep every passage once) and first_ids (documents with those first
    occurrences).  Words are parted by white space; case A-Z doesn't matter.

    Only suffixes at minimisers are retained: the smallest phrase of each ``least`` words, the
    same one wherever the words recur.  Suffixes with equal minimisers meet in one task, which
    sorts the hashes of all passages around them and compares neighbours.
    Minimisers with over ``most_suffixes`` suffixes are counted first; Spark aggregates
    their passages instead, so that no task gets them all.

    Passages in one document count too.  Rows that share an id are read as versions of one
    document, so repeated rows aren't repeats.  Rows without id or text are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, piece, _ in _pieces(batches, least):
            if (found := _retained(piece, least)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(found[4].view(np.int64))], names=["minimiser"])

    frequent = (texts.mapInArrow(minimisers, "minimiser long").groupBy("minimiser").count()
                .where(F.col("count") > most_suffixes).select("minimiser").toPandas()["minimiser"].to_numpy(np.int64))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            m = batch["minimiser"].to_numpy()
            if kept and kept[-1]["minimiser"].iloc[-1] == m[-1]:
                kept.append(batch)
                continue
            cut = int(np.searchsorted(m, m[-1]))
            if kept or cut:
                yield _compare_neighbours(pd.concat([*kept, batch.iloc[:cut]]), least)
            kept = [batch.iloc[cut:]]
        if kept:
            yield _compare_neighbours(pd.concat(kept), least)

    found = (_suffixes(texts, least, skipped=frequent).repartition("minimiser").sortWithinPartitions("minimiser")
             .mapInPandas(compare, REPEATS))
    if len(frequent):
        def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                h, doc, start = _passages(batch)
                yield pd.DataFrame({"h": h.view(np.int64), "doc_id": doc, "start": start})

        single = _suffixes(texts, least, only=frequent).mapInPandas(spread, "h long, doc_id long, start long")
        place = F.struct("doc_id", "start")
        groups = single.groupBy("h").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
        found = found.union(single.join(groups, "h").select(
            "doc_id", "start", F.col("start") + least, place != F.col("first"), F.col("first.doc_id")))

    span = F.struct("start", "end")
    return found.groupBy("doc_id").agg(
        _merged(F.collect_list(span)).alias("spans"),
        _merged(F.collect_list(F.when(F.col("later"), span))).alias("later_spans"),
        F.array_sort(F.collect_set("first_id")).alias("first_ids"))
