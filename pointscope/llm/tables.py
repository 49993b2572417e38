"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``.

========== ==========================================
documents  ``doc_id, text, lang, source, n_chars``
labels     ``doc_id, quality, toxic``, each 0 or 1
benchmark  ``item_id, text``
embeddings ``vec_id, embedding``
========== ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that is true for documents in the 25% holdout split used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id, label`` for the label column ``name``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(name).alias("label"))
