"""The languages of each text and their shares, from character n-grams of labelled texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
NO_LANGUAGE = "und"

#: The model has a table of likelihoods per language, which is broadcast; more values than this are no languages.
MOST_LANGUAGES = 1000

_GRAMS = (2, 3, 4)
_ROUNDS = 25

#: No single word makes a language less likely than this (natural logarithm).
_LEAST = -12.0

#: Words whose n-grams a task keeps, different words of texts that it weighs at a time, and languages that it counts.
_CACHED, _CHUNK, _COUNTED = 300_000, 200_000, 64


def _ngrams(words: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the words' bytes, edges included, and the place of the word that each is from."""
    padded = [f" {w} ".encode("utf-8", "replace") for w in words]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), [len(p) for p in padded])
    hashes, words_of = [], []
    for n in _GRAMS:
        h = np.zeros(max(len(data) - n + 1, 0), np.uint64)
        for j in range(n):
            h = h * np.uint64(257) + data[j:j + len(h)]
        whole = word[:len(h)] == word[n - 1:]
        hashes.append(h[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits))
        words_of.append(word[:len(h)][whole])
    return np.concatenate(hashes).astype(np.int64), np.concatenate(words_of)


def _words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def _has_letter(word: str) -> bool:
    return any(map(str.isalpha, word))


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood`` has a row per hashed n-gram and a column for each of ``languages``."""

    languages: list[str]
    log_likelihood: np.ndarray


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", bits: int = 16,
                    smoothing: float = 2000.0) -> LanguageModel:
    """Count the n-grams of every text with a language, per language.

    A language's likelihoods lean towards those of all texts, the more so the less text it has.  Rows without a
    text or a language are left out.  Only the sums by language and n-gram leave the
    tasks.  Over MOST_LANGUAGES different values are an error.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, counts in found.items():
                used = np.flatnonzero(counts)
                if len(used):
                    yield pd.DataFrame({"lang": lang, "gram": used, "n": counts[used]})
            found.clear()

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter()
                for text in texts:
                    words.update(_words(text))
                words = {w: n for w, n in words.items() if _has_letter(w)}
                grams, word = _ngrams(list(words), bits)
                if lang not in found and len(found) == _COUNTED:
                    yield from rows()
                found.setdefault(lang, np.zeros(1 << bits, np.int64))
                times = np.fromiter(words.values(), np.int64, len(words))
                found[lang] += np.bincount(grams, times[word], 1 << bits).astype(np.int64)
        yield from rows()

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (labelled.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).groupBy("lang")
              .agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts"))
              .limit(MOST_LANGUAGES + 1).toPandas().sort_values("lang", ignore_index=True))
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MOST_LANGUAGES} values")
    seen = np.zeros((1 << bits, len(counts)))
    for k, (grams, n) in enumerate(zip(counts["grams"], counts["counts"])):
        seen[grams, k] = n
    every = (seen.sum(axis=1) + 0.5) / (seen.sum() + 0.5 * len(seen))
    likelihood = (seen + smoothing * every[:, None]) / (seen.sum(axis=0) + smoothing)
    return LanguageModel(counts["lang"].tolist(), np.log(likelihood).astype(np.float32))


class _WordLikelihoods:
    """Log-likelihoods of words under each language, kept for the words of earlier texts."""

    def __init__(self, model: LanguageModel):
        self.table, self.bits = model.log_likelihood, len(model.log_likelihood).bit_length() - 1
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, len(model.languages)))

    def places(self, texts: list[Counter]) -> list[np.ndarray]:
        """The row of each word of each text; words without a letter have -1."""
        if len(self.place) > _CACHED:
            self.__init__(LanguageModel([""] * self.rows.shape[1], self.table))
        new = list({w for words in texts for w in words if w not in self.place})
        spelt = [w for w in new if _has_letter(w)]
        self.place.update(dict.fromkeys(new, -1))
        self.place.update(zip(spelt, range(len(self.rows), len(self.rows) + len(spelt))))
        grams, word = _ngrams(spelt, self.bits)
        # Each letter stands in n-grams of all lengths, so their mean counts.
        found = np.stack([np.bincount(word, column[grams], len(spelt)) for column in self.table.T], axis=1) / len(_GRAMS)
        if len(found):
            self.rows = np.concatenate((self.rows, np.maximum(found - found.max(axis=1, keepdims=True), _LEAST)))
        return [np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in texts]


def _shares(log_like: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray):
    """Proportions of the ``allowed`` languages in each text by expectation-maximisation, and the log-likelihoods.

    ``log_like`` and ``counts`` have a row per word of a text; the rows of a text begin at its place in ``starts``.
    """
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(counts))))
    like, total = np.exp(log_like), np.add.reduceat(counts, starts)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        part = shares[of] * like
        part *= (counts / part.sum(axis=1))[:, None]
        shares = np.add.reduceat(part, starts, axis=0) / total[:, None]
    return shares, np.add.reduceat(counts * np.log((shares[of] * like).sum(axis=1)), starts)


def language_shares(log_like: np.ndarray, counts: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The share of each language in each text, 0 for languages that the text can do without.

    Sets of languages are compared by log-likelihood less ``penalty`` times the logarithm
    of the number of words for each language.  A text starts with its likeliest language; the ones with the largest shares
    are added as long as the penalised likelihood grows.
    """
    languages = log_like.shape[1]
    sums = np.add.reduceat(counts[:, None] * log_like, starts, axis=0)
    shares = np.eye(languages)[sums.argmax(axis=1)]
    if languages == 1:
        return shares
    cost = penalty * np.log1p(np.add.reduceat(counts, starts))
    every, most = _shares(log_like, counts, starts, np.ones_like(sums))
    order, reached = np.argsort(-every, axis=1, kind="stable"), sums.max(axis=1)
    # No set is likelier than all languages together, which settles nearly all texts.
    open_ = np.flatnonzero(most - reached > cost)
    ends = np.append(starts[1:], len(counts))
    for size in range(2, languages + 1):
        if not len(open_):
            break
        rows = np.concatenate([np.arange(starts[i], ends[i]) for i in open_])
        begins = np.concatenate(([0], np.cumsum(ends[open_] - starts[open_])[:-1]))
        allowed = np.zeros((len(open_), languages))
        np.put_along_axis(allowed, order[open_, :size], 1.0, axis=1)
        found, likely = _shares(log_like[rows], counts[rows], begins, allowed)
        better = likely - reached[open_] > cost[open_]
        open_, found, likely = open_[better], found[better], likely[better]
        shares[open_], reached[open_] = found, likely
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "languages",
                       penalty: float = 2.0) -> DataFrame:
    """``docs`` with ``into``, the languages of each text as ``(lang, share)``, the largest share first.

    Texts that are null or have no letter have no languages, nor has any text if the model knows none.
    A column named like ``into`` is replaced, others stay.  Each word of a text is in one of its languages; what share
    each has follows from the n-gram likelihoods of all words (see :func:`language_shares`).
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang string, share double>>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shipped.value
        likelihoods = _WordLikelihoods(model)
        for texts in batches:
            found = [[] for _ in range(len(texts))]
            held: list[tuple[int, Counter]] = []

            def settle() -> None:
                rows, starts, counts, of, at = [], [], [], [], 0
                for (i, words), places in zip(held, likelihoods.places([words for _, words in held])):
                    spelt = places >= 0
                    if spelt.any():
                        starts.append(at)
                        of.append(i)
                        rows.append(places[spelt])
                        counts.append(np.fromiter(words.values(), np.float64, len(words))[spelt])
                        at += len(rows[-1])
                held.clear()
                if of:
                    log_like = likelihoods.rows[np.concatenate(rows)]
                    shares = language_shares(log_like, np.concatenate(counts), np.array(starts), penalty)
                    for i, share in zip(of, shares):
                        order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
                        found[i] = [{"lang": model.languages[k], "share": min(float(share[k]), 1.0)} for k in order]

            waiting = 0
            for i, text in enumerate(texts if model.languages else []):
                held.append((i, _words(text)))
                waiting += len(held[-1][1])
                if waiting > _CHUNK:
                    settle()
                    waiting = 0
            if held:
                settle()
            yield pd.Series(found)

    return docs.withColumn(into, identify(F.col(text_col)))
