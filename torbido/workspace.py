"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Streaming checkpoints, saved models and intermediate tables must live on
storage every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to
a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return os.path.join(shared_dir(spark), "torbido", f"{purpose}-{uuid.uuid4().hex[:12]}")


def models_dir(spark: SparkSession) -> str:
    """Default home of saved models, under the shared folder."""
    return os.path.join(shared_dir(spark), "torbido", "models")


def materialize(df, purpose: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Used for intermediate results that several later steps read: they are
    computed once, and the written table cuts the lineage, so a lost executor
    re-reads the table instead of recomputing everything before it.
    """
    spark = df.sparkSession
    path = os.path.join(new_run_dir(spark, purpose), "table")
    df.write.parquet(path)
    return spark.read.parquet(path)
