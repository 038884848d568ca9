"""Spelling variants: words that one inserted, deleted or replaced character tells apart."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torbido.workspace import materialize

WORD = r"[A-Za-zÀ-ÿ]+"

#: A word's hash is a polynomial in its code points, so the hash of an edit follows from that of the word.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bits of a filter per word, and the bits that a word sets in its 64-bit block.
BITS_PER_WORD = 24
_PROBES = 5
_LEAST_BLOCKS = 4096

#: Words of one filter, and 64-bit blocks that are broadcast at a time (64 MB).
FILTER_WORDS = 4_000_000
BROADCAST_BLOCKS = 8_000_000

#: Characters of words that a task edits at a time.
_CHUNK = 1 << 18


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: every maximal run of Latin letters in the texts, A-Z in lower case, with n = 1."""
    lower = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"),
                       F.lit(1).cast("long").alias("n"))


def _characters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(
        len(words), -1).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _place(h: np.ndarray, blocks: int, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, block and bits of mixed hashes in the filters of one word length."""
    spot = (h >> np.uint64(32)) * np.uint64(blocks * parts) >> np.uint64(32)
    bits = np.zeros_like(h)
    for k in range(_PROBES):
        bits |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
    return spot // np.uint64(blocks), spot % np.uint64(blocks), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Length, row numbers and words; words of one length in chunks of bounded size."""
    words, rows = words.tolist(), defaultdict(list)
    for i, word in enumerate(words):
        rows[len(word)].append(i)
    for length, found in rows.items():
        step = max(1, _CHUNK // max(length, 1))
        for i in range(0, len(found), step):
            part = found[i:i + step]
            yield length, np.array(part), [words[j] for j in part]


def _filter_sizes(vocabulary: DataFrame, filter_words: int) -> dict[int, tuple[int, int]]:
    """Blocks per filter and number of filters for each word length; long shards are split."""
    sizes = {}
    for length, count in vocabulary.groupBy(F.char_length("word")).count().collect():
        parts = -(-count // filter_words)
        sizes[length] = max(_LEAST_BLOCKS, -(-count * BITS_PER_WORD // (64 * parts))), parts
    return sizes


def _filter_bits(vocabulary: DataFrame, sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """The blocked Bloom filters as rows ``(length, part, block, bits)``, empty blocks left out."""
    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, words in _by_length(batch["word"]):
                h = _mixed((_characters(words) * _powers(length)).sum(axis=1, dtype=np.uint64))
                part, block, mask = _place(h, *sizes[length])
                yield pd.DataFrame({"length": length, "part": part.astype(np.int32), "block": block.astype(np.int64),
                                    "bits": mask.view(np.int64)})

    return (vocabulary.select("word").mapInPandas(bits, "length int, part int, block long, bits long")
            .groupBy("length", "part", "block").agg(F.bit_or("bits").alias("bits")))


def _edits(words: list[str], length: int, alphabet: np.ndarray, known) -> Iterator[tuple[int, str, bool]]:
    """(row, edited word, whether a character was deleted) of all edits that ``known`` may have.

    An insertion is a deletion seen from the longer word, so only deletions and replacements are made.
    """
    chars, powers = _characters(words), _powers(length)
    terms = chars * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    for new in alphabet:
        rows, at = np.nonzero((chars != new) & known(length, _mixed(whole - terms + new * powers)))
        for i, j in zip(rows.tolist(), at.tolist()):
            yield i, words[i][:j] + chr(new) + words[i][j + 1:], False
    if length > 1:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        deleted = before + (whole - before - terms) * np.uint64(_BASE_INVERSE)
        last_of_run = np.ones_like(chars, bool)
        last_of_run[:, :-1] = chars[:, :-1] != chars[:, 1:]
        rows, at = np.nonzero(last_of_run & known(length - 1, _mixed(deleted)))
        for i, j in zip(rows.tolist(), at.tolist()):
            yield i, words[i][:j] + words[i][j + 1:], True


def _broadcast_sets(sizes: dict[int, tuple[int, int]], most_blocks: int) -> Iterator[list[tuple[int, int]]]:
    """The filters (length, part) in sets of at most ``most_blocks`` blocks, or of one filter."""
    held, blocks = [], 0
    for length, (size, parts) in sorted(sizes.items()):
        for part in range(parts):
            if held and blocks + size > most_blocks:
                yield held
                held, blocks = [], 0
            held.append((length, part))
            blocks += size
    if held:
        yield held


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS,
               broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """``(word, near, n)``: all words at one edit from each word, with their n; both directions of each pair.

    ``vocabulary`` has distinct ``word``s and their ``n``.  Each word's edits are probed
    against Bloom filters of the vocabulary, sharded by word length.  Filters are broadcast in sets of
    bounded size, one job per set, however large the vocabulary is.  Only edits that a filter
    may hold are joined to the vocabulary, which removes the false ones.
    """
    spark = vocabulary.sparkSession
    sizes = _filter_sizes(vocabulary, filter_words)
    alphabet = np.array(sorted(ord(c) for c, in vocabulary.select(
        F.explode(F.split("word", "")).alias("c")).where("c <> ''").distinct().collect()), np.uint64)
    bits = materialize(_filter_bits(vocabulary, sizes), "spelling-filters")
    found = []
    for wanted in _broadcast_sets(sizes, broadcast_blocks):
        filters = {key: np.zeros(sizes[key[0]][0], np.uint64) for key in wanted}
        (first, first_part), (last, last_part) = wanted[0], wanted[-1]
        here = F.struct("length", "part").between(
            F.struct(F.lit(first), F.lit(first_part)), F.struct(F.lit(last), F.lit(last_part)))
        for (length, part), rows in bits.where(here).toPandas().groupby(["length", "part"]):
            filters[length, part][rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        shipped = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            filters = shipped.value
            parts_of = defaultdict(list)
            for length, part in filters:
                parts_of[length].append(part)

            def known(length: int, h: np.ndarray) -> np.ndarray:
                hit = np.zeros(h.shape, bool)
                if length in parts_of:
                    part, block, mask = _place(h, *sizes[length])
                    for p in parts_of[length]:
                        here = filters[length, p][block]
                        hit |= (part == p) & (here & mask == mask)
                return hit

            for batch in batches:
                for length, rows, words in _by_length(batch["word"]):
                    reached = {length, length - 1} & parts_of.keys()
                    edits = list(_edits(words, length, alphabet, known)) if reached else []
                    if edits:
                        of = rows[[i for i, _, _ in edits]]
                        yield pd.DataFrame({"word": batch["word"].to_numpy()[of], "n": batch["n"].to_numpy()[of],
                                            "near": [e for _, e, _ in edits], "shorter": [d for _, _, d in edits]})

        found.append(materialize(vocabulary.select("word", "n").mapInPandas(
            probe, "word string, n long, near string, shorter boolean"), "spelling-candidates"))
        shipped.unpersist()
    if not found:
        return vocabulary.select("word", F.col("word").alias("near"), "n").limit(0)
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.union(more)
    pairs = candidates.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there = F.struct("word", "near", F.col("near_n").alias("n"))
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), "n")
    return pairs.select(F.inline(F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word's chain of forms ends.  Each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2,
                    filter_words: int = FILTER_WORDS, broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """Each word with the more frequent spelling that it is probably a variant of.

    ``words`` has a ``word`` and its count ``n``; repeated rows add up, null words are left out.
    Words of fewer than ``min_length`` characters or ``min_count`` occurrences take no part.

    Returns word, form, root, n, n_near and form_n.  ``n_near`` counts the words at one edit.
    ``form`` is the most frequent of them (the first in code-point order, if several are), if it
    has at least ``ratio`` times the word's occurrences, else null.  ``root`` is where the forms
    of forms end, the word itself if it has no form.  ``ratio`` must exceed 1, so chains end.
    """
    if ratio <= 1:
        raise ValueError("ratio must be greater than 1")
    vocabulary = materialize(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                             .where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary, filter_words, broadcast_blocks).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    form_n = -F.col("best.n")
    judged = materialize(vocabulary.join(best, "word", "left").withColumn("found", form_n >= F.col("n") * ratio).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("found"), F.col("best.near")).alias("form"), F.when(F.col("found"), form_n).alias("form_n")),
        "spelling-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
