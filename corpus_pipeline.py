"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory containing
the tables from ``pointscope.llm.tables``. Its output is checkpointed to Parquet and read back as
the next stage's ``docs``, so losing an executor only recomputes part of one stage. All stages
except the last preserve the input columns, and empty input produces empty output. Stages that run
Python tasks limit the session's Arrow batch size; see ``limit_arrow_batch_size``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.llm.decontamination import find_contamination
from pointscope.llm.memory import limit_arrow_batch_size
from pointscope.llm.mixing import assign_cyclic_weights, mix_sources
from pointscope.llm.near_duplicates import drop_near_duplicates
from pointscope.llm.packing import pack_documents
from pointscope.llm.queries import (
    MIX_COPIES,
    MIX_SHARE,
    MIX_WEIGHTS,
    TOXICITY_THRESHOLD,
)
from pointscope.llm.tables import read_table, read_training_labels
from pointscope.llm.tokenizer import Tokenizer
from pointscope.llm.toxicity import fit_toxicity, score_toxicity
from pointscope.plans.lineage import new_scratch_path, scratch_scope
from pointscope.sources.store import Store, Table


def _filter_docs(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns that ``annotate`` adds, returning only the original columns."""
    return (
        annotate(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus and labels in ``sf_dir``.

    Scoring uses only the text column. Null or empty texts get the lowest score.
    """
    limit_arrow_batch_size(spark)
    corpus = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(corpus, read_training_labels(spark, sf_dir, "toxic"))
    return _filter_docs(
        docs, lambda df: score_toxicity(df, model), F.col("score") < TOXICITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Repeated rows are reduced to one. Texts that are null or have no words are not grouped and are
    retained.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item.

    Matching uses only the text column. Null or empty texts are retained.
    """
    limit_arrow_batch_size(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_docs(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of the words.

    Null is treated as a separate source, duplicate rows are counted separately, and texts without
    words are dropped.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack all token ids into sequences.

    A null or empty text produces a single end-of-document token.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    ``output`` is the path of a ``Store`` with one table per stage. Each stage attempt writes to a
    new directory and is committed only on completion, so rerunning resumes a failed run. Without
    ``output``, results are kept only for the lifetime of the application.
    """
    Tokenizer()  # Fail fast on a missing vocabulary instead of in the last stage
    store = Store(spark, output or new_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has_commit(name):
            with scratch_scope(spark), store.commit(name) as commit:
                commit.replace(Table(name), stage(spark, docs, sf_dir))
        docs = store.read(Table(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a folder for the result of every stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.getOrCreate()
    run(session, arguments.data_dir, arguments.output)
    print(Store(session, arguments.output).location(Table(STAGES[-1][0])))
