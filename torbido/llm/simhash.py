"""Near-duplicate texts by SimHash fingerprints, found through their byte positions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torbido.llm.components import connected_components
from torbido.llm.texts import free_name, words
from torbido.workspace import materialize

#: Three groups of the eight byte positions.  Any four positions include a triple
#: that lies in one group, or has two in a group and one in the next (20 triples).
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [t for g in _GROUPS for t in combinations(g, 3)] + [
    (*pair, other)
    for g, nxt in zip(_GROUPS, _GROUPS[1:] + _GROUPS[:1])
    for pair in combinations(g, 2)
    for other in nxt
]
MAX_BITS = 4

#: Fingerprints of one posting list that a task compares at a time; longer lists are split.
LIST_BLOCK = 50_000


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' XXH64 values have it."""
    w = words(text)
    if not w:
        return 0
    joined = b" ".join(w)
    ends = np.cumsum([len(x) + 1 for x in w]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(w) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(joined[s:e], 42) for s, e in zip(starts.tolist(), last.tolist())], dtype=">u8")
    ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(h)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Column form of ``simhash``: the 64 bits as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def hex_digits(fingerprints: Column) -> Column:
    """The 64 bits as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprints)), 16, "0")


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count filter, then check: at least 8 - MAX_BITS equal bytes, at most MAX_BITS different bits."""
    x = np.bitwise_xor(a, b).view(np.uint64)
    shared = (x.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    close = shared >= 8 - MAX_BITS
    close[close] = np.bitwise_count(x[close]) <= MAX_BITS
    return close


def _spanning_links(f: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in one list, one per fingerprint at most."""
    found, rest = [], f
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for pivot in queue.pop():
                near = _close(np.full(len(rest), pivot), rest)
                if near.any():
                    found.append((np.full(near.sum(), pivot), rest[near]))
                    queue.append(rest[near])
                    rest = rest[~near]
    return found


def _links_of_lists(keys: np.ndarray, f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links inside posting lists; equal ``keys`` stand together and mark one list."""
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(cuts)
    found = []
    for start in cuts[:-1][sizes == 2], cuts[:-1][sizes == 3], cuts[:-1][sizes == 3] + 1:
        near = _close(f[start], f[start + 1])
        found.append((f[start][near], f[start + 1][near]))
    start = cuts[:-1][sizes == 3]
    near = _close(f[start], f[start + 2])
    found.append((f[start][near], f[start + 2][near]))
    for i in np.flatnonzero(sizes > 3):
        found += _spanning_links(f[cuts[i]:cuts[i + 1]])
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _links_in_partition(batches):
    """Stream a partition sorted by posting list; a list is never cut between two calls."""
    kept = None
    for batch in batches:
        part = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        k = part["posting"].to_numpy()
        cut = int(np.searchsorted(k, k[-1]))
        kept = part.iloc[cut:]
        if cut:
            a, b = _links_of_lists(k[:cut], part["f"].to_numpy()[:cut].astype(np.int64))
            yield pd.DataFrame({"a": a, "b": b})
    if kept is not None:
        a, b = _links_of_lists(kept["posting"].to_numpy(), kept["f"].to_numpy().astype(np.int64))
        yield pd.DataFrame({"a": a, "b": b})


def fingerprint_links(fingerprints: DataFrame, list_block: int = LIST_BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at MAX_BITS or fewer differing bits.

    Two such fingerprints agree in at least four of eight bytes, hence in one of the
    TRIPLES.  The inverted index has a posting list per triple and its three byte
    values.  In a list, shared bytes are counted per pair, and pairs that reach four
    are checked bit by bit.  A list of copies yields a chain of links, not all pairs.
    A list longer than ``list_block`` is dealt to tasks as pairs of blocks.
    ``fingerprints`` has one distinct, non-null long column.
    """
    f = F.col(fingerprints.columns[0])
    byte = [F.shiftrightunsigned(f, 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    postings = fingerprints.select(f.alias("f"), F.explode(F.array(*[
        F.lit(n << 24) + byte[x] * 65536 + byte[y] * 256 + byte[z] for n, (x, y, z) in enumerate(TRIPLES)
    ])).alias("list"))
    long_lists = (postings.groupBy("list").count().where(F.col("count") > list_block)
                  .select("list", F.ceil(F.col("count") / list_block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int")
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    dealt = (postings.join(long_lists, "list", "left")
             .select("f", "list", F.explode(blocks).alias("block"))
             .select("f", (F.col("list") * F.lit(1 << 32) + F.col("block")).alias("posting")))
    return (dealt.repartition("posting").sortWithinPartitions("posting")
            .mapInPandas(_links_in_partition, "a long, b long"))


def _in_components(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with ``component``, a fingerprint that names the component.

    Components can share their smallest id, if different texts have it, but never a fingerprint.
    """
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle).alias("f")), "simhash")
    classes = materialize(marked.groupBy("f").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    component = connected_components(fingerprint_links(classes.select("f")))
    named = (classes.join(component, classes["f"] == component["node"], "left")
             .select("f", "first_id", F.coalesce("component", "f").alias("component")))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = named.join(ids, "component").select("f", "component_id", "component")
    return marked.join(of_class, "f").select(
        "doc_id", hex_digits(F.col("f")).alias("fingerprint"), "component_id", "component")


def near_duplicates(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents are linked at MAX_BITS or fewer differing bits; ``component_id`` is the
    smallest id reachable over links.  Null, empty and blank texts have fingerprint 0
    and are linked like others.  Rows without an id are kept; a component of such rows
    alone has a null ``component_id``.  Other columns of ``docs`` are ignored.
    """
    return _in_components(docs, shingle, id_col, text_col).drop("component")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest id stays, once.

    Columns stay as they are.  If several rows have that id, the one with the smallest
    fingerprint stays; in a component without ids one row stays.
    """
    found = _in_components(docs, shingle, id_col, text_col)
    own = F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("fingerprint"))
    kept = found.groupBy("component").agg(F.first("component_id").alias("component_id"), F.min(own).alias("own"))
    key, f = free_name(docs, "key"), free_name(docs, "fingerprint")
    kept = kept.select(F.coalesce(F.col("component_id").cast("string"), F.lit("")).alias(key), F.col("own").alias(f))
    marked = docs.withColumns({key: F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                               f: hex_digits(fingerprint(F.col(text_col), shingle))})
    return marked.join(kept, [key, f], "left_semi").dropDuplicates([key, f]).select(*docs.columns)
