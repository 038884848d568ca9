"""From raw documents to a sharded training corpus, in five stages.

Each stage takes the documents that the one before kept, as (spark, docs, tables_dir).
All but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from torbido.llm import decontamination, mixing, quality_rules, sharding, simhash
from torbido.llm.queries import SHARDS, SOURCE_WEIGHTS
from torbido.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.drop_low_quality(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    return simhash.drop_near_duplicates(docs)


def drop_evaluation_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents contaminated by the table ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its output shard and its slot there."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_evaluation_texts),
    ("source mix", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
