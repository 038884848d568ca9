"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torbido.llm import (decontamination, language_id, mixing, quality_model, quality_rules, repeated_passages,
                         secret_scan, sharding, simhash, token_counts)
from torbido.workspace import materialize, new_run_dir

SHARDS = 24
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the evaluation texts."""
    docs, items = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = F.col("found")
    return decontamination.find_passages(docs.select("doc_id", "text"), items).select(
        "doc_id", found["n_words"].alias("n_words"), decontamination.words_hit(found).alias("n_hit"),
        F.size(found["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(found).alias("contaminated"), found["spans"].alias("removal_spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of each document; a quarter of the ids is held out from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    weights = quality_model.train_quality_model(docs, labels)
    return quality_model.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs, tokenizer, f"{new_run_dir(spark, 'token-counts')}/counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and the joint verdict of the rules."""
    measured = _table(spark, tables_dir, "documents").select("doc_id", quality_rules.measures(F.col("text")).alias("quality"))
    q = F.col("quality")
    return quality_rules.judge(materialize(measured, "quality-measures")).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "probability")])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and their places."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def documents_with_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more, with the places to cut."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing.mix_plan(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, and the one it would have with a shard more."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_hash(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document and its share; a fifth of the ids is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"),
                        F.coalesce(main["lang"], F.lit(language_id.NO_LANGUAGE)).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
