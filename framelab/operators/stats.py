"""Per-position feature statistics and standardization of pixel arrays.

Every task sums its frames position by position with NumPy and sends one row per position
(count, mean, squared deviations), so pixels never become rows and only (positions x tasks)
rows cross the network however many frames there are.  For scaling, the statistics are packed into one row
holding a mean array and an sd array (its size is the feature count, not the row
count) and joined to the frames on a constant key with a broadcast hash join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelab.functions.arrays import standardize_array


def _merge(a: tuple, b: tuple) -> tuple:
    """(count, mean, squared deviations) per position of two sets of rows; the shorter one is padded."""
    width = max(len(a[0]), len(b[0]))
    (n, m, d), (k, o, e) = (tuple(np.pad(v, (0, width - len(v))) for v in part) for part in (a, b))
    total = np.maximum(n + k, 1)
    gap = o - m
    return n + k, m + gap * k / total, d + e + gap * gap * n * k / total


#: Values summed at a time: the sums need several temporary arrays of that length.
PIECE_VALUES = 1 << 20


def _short_pieces(batches):
    """The arrays of all batches in pieces of about ``PIECE_VALUES`` values, however many rows a batch has."""
    for batch in batches:
        column = batch.column(0)
        step = max(1, PIECE_VALUES * len(column) // max(1, len(column.flatten())))
        for start in range(0, len(column), step):
            yield column.slice(start, step)


def _position_moments(batches):
    """One row per position for all arrays of a task: non-null count, mean and squared deviations."""
    total = (np.zeros(0),) * 3
    for column in _short_pieces(batches):
        sizes = np.diff(np.asarray(column.offsets))
        values = column.flatten()
        if not len(values):
            continue
        pos = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        known = np.asarray(values.is_valid())
        pos, x = pos[known], np.asarray(values.drop_null(), dtype=np.float64)
        n = np.bincount(pos).astype(np.float64)
        mean = np.bincount(pos, x) / np.maximum(n, 1)
        total = _merge(total, (n, mean, np.bincount(pos, (x - mean[pos]) ** 2)))
    n, mean, spread = total
    seen = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(seen + 1, pa.int32()), pa.array(n[seen].astype(np.int64)),
                                      pa.array(mean[seen]), pa.array(spread[seen])], names=["pos", "n", "mean", "spread"])


def feature_stats(frames: DataFrame, array_col: str = "pixels") -> DataFrame:
    """(pos, n, mean, sd): non-null count, mean and sample sd (null when n < 2) per 1-based position."""
    parts = (frames.where(F.col(array_col).isNotNull()).select(F.col(array_col).cast("array<double>").alias("a"))
             .mapInArrow(_position_moments, "pos int, n long, mean double, spread double"))
    merged = parts.groupBy("pos").agg(F.collect_list(F.struct("n", "mean", "spread")).alias("parts"))
    n = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"])
    mean = F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["mean"] * p["n"]) / F.col("n")
    spread = F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["spread"] + p["n"] * F.pow(p["mean"] - F.col("mean"), F.lit(2)))
    return (merged.withColumn("n", n).withColumn("mean", mean)
            .select("pos", "n", "mean", F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("sd")))


def stats_vectors(stats: DataFrame, width: int | None = None) -> DataFrame:
    """One row (_key, means, sds) with arrays indexed by position - 1; absent positions hold null."""
    agg = stats.agg(F.max("pos").alias("_p"),
                    F.map_from_entries(F.collect_list(F.struct("pos", F.struct("mean", "sd")))).alias("_m"))
    p = F.lit(width) if width is not None else F.col("_p")
    idx = F.sequence(F.lit(1), p)
    return agg.select(
        F.lit(1).alias("_key"),
        F.transform(idx, lambda i: F.element_at(F.col("_m"), i)["mean"]).alias("means"),
        F.transform(idx, lambda i: F.element_at(F.col("_m"), i)["sd"]).alias("sds"))


def standardize(df: DataFrame, stats: DataFrame, array_col: str = "pixels", out_col: str = "z",
                width: int | None = None) -> DataFrame:
    """Add ``out_col`` = element-wise z-scores of ``array_col`` under the given statistics."""
    vec = F.broadcast(stats_vectors(stats, width))
    joined = df.withColumn("_key", F.lit(1)).join(vec, "_key")
    return joined.withColumn(out_col, standardize_array(array_col, "means", "sds")).drop("_key", "means", "sds")


def join_stats(long: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join per-position (mean, sd) to long pixel rows; a position without statistics gets nulls."""
    return long.join(stats.select("pos", "mean", "sd"), "pos", "left").select(
        "frame_id", "pos", "value", "mean", "sd")
