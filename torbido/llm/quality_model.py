"""Text quality learned from labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of letters and digits, or of other visible characters; both say much about quality.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def ngram_features(text: bytes | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a text as a sparse vector of length 1: (indices, values)."""
    words = TOKEN.findall(text or b"")
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)
    one = one * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    indices, counts = np.unique(np.concatenate((one, two)), return_counts=True)
    values = np.log1p(counts)
    return indices.astype(np.int64), values / max(float(np.sqrt(values @ values)), 1e-9)


def _probability(score: float) -> float:
    return 1 / (1 + float(np.exp(-min(max(score, -35.0), 35.0))))


def follow_the_leader(examples: list[tuple[bytes | None, int]], bits: int, epochs: int = 8, alpha: float = 3.0,
                      beta: float = 1.0, l1: float = 0.001, l2: float = 0.0) -> np.ndarray:
    """Weights of a logistic regression by follow-the-regularised-leader updates (McMahan et al., 2013).

    The last weight is the intercept.  Small weights stay exactly 0.
    """
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(i):
        pull = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[i])) / alpha + l2)

    rows = [(np.append(i, 1 << bits), np.append(v, 1.0), y) for (i, v), y in
            ((ngram_features(t, bits), y) for t, y in examples)]
    for _ in range(epochs):
        for i, v, y in rows:
            w = weights(i)
            g = (_probability(w @ v) - y) * v
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(len(z)))


def draw_labelled(docs: DataFrame, labels: DataFrame, most_rows: int, seed: int = 42, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """At most ``most_rows`` labelled texts ``(text, label, order)``, drawn at random by a hash of their ids.

    The ids are drawn first, from ids alone.  Only the texts of drawn ids move, so the
    shuffle doesn't grow with the texts of ``docs``.  If ids repeat, each pair of a text and
    a label counts as a row.
    """
    labelled = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64(F.lit(seed), F.col("id")).alias("order")
    drawn = (labelled.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
             .select("id", "label", order).orderBy("order", "label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return (texts.join(F.broadcast(drawn), "id").select("text", "label", "order")
            .orderBy("order", "text", "label").limit(most_rows))


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, bits: int = 18, seed: int = 42,
                        id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Fit the model on at most ``most_rows`` documents with a label (see :func:`draw_labelled`).

    Rows without a label are left out; null texts count as empty.  One task fits the
    model, since each update builds on the one before; the bound keeps its input small.
    Without any rows all weights are 0 and every score is 0.5.
    """
    sample = draw_labelled(docs, labels, most_rows, seed, id_col, text_col, label_col)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [e for b in batches for e in zip(b["order"], b["text"], b["label"])]
        examples.sort(key=lambda e: (e[0], e[1] or b"", e[2]))
        w = follow_the_leader([(t, y) for _, t, y in examples], bits)
        used = np.flatnonzero(w)
        yield pd.DataFrame({"i": used, "w": w[used]})

    weights = np.zeros((1 << bits) + 1)
    fitted = sample.coalesce(1).mapInPandas(fit, "i long, w double").toPandas()
    weights[fitted["i"].to_numpy(np.int64)] = fitted["w"].to_numpy(np.float64)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good: the sparse dot product of its n-grams and the weights.

    Null and empty texts get the score of the intercept alone.
    """
    bits = (len(weights) - 1).bit_length() - 1
    shipped = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shipped.value
        found = (ngram_features(t, bits) for t in texts)
        return pd.Series([_probability(w[i] @ v + w[-1]) for i, v in found], dtype="float64")

    return docs.withColumn(into, score(F.col(text_col).cast("binary")))
