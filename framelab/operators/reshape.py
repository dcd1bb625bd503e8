"""Wide <-> long reshaping of pixel arrays and image coordinates.

Pixels stay in one array column; the long form (one row per pixel) is produced with
``posexplode``, which runs inside whole-stage code generation, and rebuilt per frame
with a sorted ``collect_list``.  Image geometry comes from the camera register.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_pixels(df: DataFrame, key: str = "frame_id", array_col: str = "pixels",
                   pos_col: str = "pos", value_col: str = "value") -> DataFrame:
    """(key, pos 1-based, value) per element of every non-null array; null elements kept."""
    return (df.select(key, F.posexplode(array_col).alias("_k", value_col))
            .select(key, (F.col("_k") + 1).cast("int").alias(pos_col), value_col))


def pivot_pixels(long: DataFrame, key: str = "frame_id", pos_col: str = "pos",
                 value_col: str = "value", array_col: str = "pixels") -> DataFrame:
    """(key, array) with values in ascending position; a repeated (key, pos) raises an error."""
    grouped = long.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), F.col(value_col).alias("v")))).alias("_e"))
    values = F.transform(F.col("_e"), lambda e: e["v"])
    positions = F.array_compact(F.array_distinct(F.transform(F.col("_e"), lambda e: e["p"])))
    return grouped.select(key, F.when(F.size("_e") == F.size(positions), values).otherwise(
        F.raise_error(F.concat(F.lit("repeated position in frame "), F.col(key).cast("string")))
    ).alias(array_col))


def image_coordinates(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """(frame_id, k, h, w, value): pixel k from 0 with its camera's image height and width.

    The camera is looked up once per frame, before its pixels become rows.  Pixels of a camera that
    is not registered keep null sizes.  The register is a small dimension table; Spark's runtime size
    check decides whether to broadcast it.
    """
    geometry = cameras.select("camera_id", F.col("height").alias("h"), F.col("width").alias("w"))
    placed = frames.select("frame_id", "camera_id", "pixels").join(geometry, "camera_id", "left")
    return placed.select("frame_id", "h", "w", F.posexplode("pixels").alias("k", "value"))


def image_grid(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """(frame_id, row, col, value) in image coordinates, both from 0."""
    return image_coordinates(frames, cameras).select(
        "frame_id", F.floor(F.col("k") / F.col("w")).cast("int").alias("row"),
        (F.col("k") % F.col("w")).cast("int").alias("col"), "value")


def image_orient(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """(frame_id, x, y, value): transposed and flipped so that x runs left to right, y bottom to top."""
    coords = image_coordinates(frames, cameras)
    row = F.floor(F.col("k") / F.col("w")).cast("int")
    return coords.select("frame_id", (F.col("k") % F.col("w") + 1).cast("int").alias("x"),
                         (F.col("h") - row).cast("int").alias("y"), "value")


def gray_levels(frames: DataFrame, levels: int = 256) -> DataFrame:
    """(frame_id, pos, level): each frame mapped to ``levels`` gray levels over its own range.

    level = least(levels - 1, floor(levels * (v - lo) / (hi - lo))); a flat frame is all 0.
    """
    ranged = frames.select("frame_id", "pixels", F.array_min("pixels").alias("_lo"),
                           F.array_max("pixels").alias("_hi"))
    exploded = ranged.select("frame_id", "_lo", "_hi", F.posexplode("pixels").alias("_k", "v"))
    lo, hi, v = F.col("_lo"), F.col("_hi"), F.col("v")
    level = (F.when(v.isNull(), F.lit(None))
             .when(hi == lo, F.lit(0))
             .otherwise(F.least(F.lit(levels - 1), F.floor(F.lit(float(levels)) * (v - lo) / (hi - lo)))))
    return exploded.select("frame_id", (F.col("_k") + 1).cast("int").alias("pos"), level.cast("int").alias("level"))


def align_columns(frames: DataFrame, names: DataFrame, template: Sequence[str], key: str = "file_name",
                  array_col: str = "pixels") -> DataFrame:
    """One column per name of ``template``, in its order, in place of an array of values.

    ``names`` (key, pixel_names) tells which name each element of a key's arrays has.  A name that a key
    lacks gives nulls.
    """
    order = names.select(key, F.transform(
        F.array(*map(F.lit, template)).cast("array<string>"),
        lambda n: F.nullif(F.array_position("pixel_names", n), F.lit(0)).cast("int")).alias("_order"))
    aligned = frames.join(order, key).withColumn(
        "_values", F.transform("_order", lambda at: F.element_at(F.col(array_col), at)))
    others = [F.col(f"`{c}`") for c in frames.columns if c != array_col]
    return aligned.select(*others, *[F.get("_values", F.lit(i)).alias(n) for i, n in enumerate(template)])
