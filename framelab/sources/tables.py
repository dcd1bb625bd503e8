"""Parquet tables of the frame workload.

| table          | content                                                        |
| -------------- | -------------------------------------------------------------- |
| frames         | labelled frames, with repeats and re-ingested corrections      |
| score_frames   | unlabelled frames to score, one row per frame                  |
| model_scores   | saved probabilities per model, frame and split                 |
| csv_lines      | raw lines of uploaded wide CSV files                           |
| cameras        | camera register with image height and width                    |
| coefficients   | saved linear-model weights, pos 0 being the intercept          |
| fold_deviances | held-out deviance per model, penalty step and fold             |
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("frames", "score_frames", "model_scores", "csv_lines", "cameras",
               "coefficients", "fold_deviances")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
