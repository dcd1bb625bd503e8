"""Prepare a text corpus for training: filter, deduplicate and pack its documents.

``STAGES`` lists the steps in order.  Each takes the documents that the step before kept, as a
DataFrame with the columns of the ``documents`` table, and all but the last return such documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framelab.llm import packing, quality_rules, repeated_passages, similarity_join, toxicity
from framelab.llm.stored import stored
from framelab.llm.texts import read_documents


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality_rules.keep_passing(docs)


def civility(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the confirmed examples finds toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.keep_civil(docs, toxicity.learn_toxicity(docs, labels))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.one_per_class(docs)


def passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that several documents share."""
    return repeated_passages.deduplicated(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", quality), ("toxicity", civility), ("near copies", near_copies),
          ("repeated passages", passages), ("packing", sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
