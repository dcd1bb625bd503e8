"""What the corpus operators share: table access, words, and keeping a caller's columns apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything between it is a word.
SPACES = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """Array of the words of a text; a null, empty or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def packed(docs: DataFrame, *extra: Column) -> DataFrame:
    """The caller's row as one struct ``row`` beside ``extra``, so that no names can clash."""
    return docs.select(F.struct("*").alias("row"), *extra)
