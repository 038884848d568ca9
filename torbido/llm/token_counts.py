"""Token counts of texts, kept in a table so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE = "tokenizer string, digest binary, n_tokens long"

#: Bytes of text that are encoded at a time.
ENCODE_BYTES = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; null counts as empty, nothing else is normalised, as any byte may matter."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def tokenizer_digest(definition: str) -> str:
    """Names a tokenizer: the digest of its definition and the library version that reads it."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()


def _in_pieces(texts: list[str]) -> Iterator[list[str]]:
    piece, size = [], 0
    for t in texts:
        piece.append(t)
        size += len(t)
        if size >= ENCODE_BYTES:
            yield piece
            piece, size = [], 0
    yield piece


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each whole text under the tokenizer.

    ``cache_path`` is a Parquet table of counts by tokenizer and text digest; it is
    made if missing.  Texts whose digest it lacks are encoded, each distinct text once, and
    appended.  Then every row gets its count by digest.  No begin, end or other special
    tokens are added.  Null and empty texts have 0 tokens.  A column of ``docs`` named
    n_tokens is replaced.  If a run is repeated after a failure, or two overlap, equal
    counts may be appended twice; readers take one of them.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    version = tokenizer_digest(definition)
    shipped = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(shipped.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            counts = [len(e) for piece in _in_pieces(batch["text"].tolist())
                      for e in tokenizer.encode_batch_fast(piece, add_special_tokens=False)]
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"], "n_tokens": counts})

    def known() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)

    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)
    texts = docs.select(text_digest(F.col(text_col)).alias("digest"), F.coalesce(text_col, F.lit("")).alias("text"))
    missing = texts.dropDuplicates(["digest"]).join(known(), "digest", "left_anti")
    missing.select("digest", "text").mapInPandas(encode, CACHE).write.mode("append").parquet(cache_path)

    counts = known().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    own = docs.drop("n_tokens")
    digest = "text_digest_of_row"
    return own.withColumn(digest, text_digest(F.col(text_col))).join(
        counts.withColumnRenamed("digest", digest), digest).select(*own.columns, "n_tokens")
