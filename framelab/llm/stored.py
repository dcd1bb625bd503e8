"""Intermediate results that several later steps read: written once to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from framelab.session import checkpoint_dir


def new_folder(spark, purpose: str) -> str:
    """A fresh path below the session's checkpoint folder, which all executors share."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    This cuts the lineage: lost executors cost a re-read, not a recomputation.  The files stay
    until the checkpoint folder is cleaned, because the returned frame reads them lazily.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
