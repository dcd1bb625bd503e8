"""Cleaning of labelled frames.

The frames table carries exact repeats and re-ingested copies (some correcting the
label).  A frame's current version is its row with the latest ``ingested_at``; ties
go to the greatest ``estado`` with nulls last, which makes exact repeats count once.

The newest-version pick is a ``row_number() = 1`` filter over a window keyed by
``frame_id``; Spark turns it into a map-side group limit before the shuffle, so a
frame copied many times costs one row per input partition, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelab.functions.arrays import all_present
from framelab.functions.labels import encode_label
from framelab.functions.time import daylight_bucket, hour_of, minute_of, seconds_since_epoch

PIXELS_PER_FRAME = 1200


def latest_versions(frames: DataFrame, key: str = "frame_id") -> DataFrame:
    """One row per key: latest ingested_at, then greatest estado (nulls last)."""
    order = Window.partitionBy(key).orderBy(F.col("ingested_at").desc(), F.col("estado").desc_nulls_last())
    return (frames.withColumn("_version", F.row_number().over(order))
            .where(F.col("_version") == 1).drop("_version"))


def frame_labels(frames: DataFrame) -> DataFrame:
    """frame_id -> label of the current version; reads only the three narrow columns."""
    latest = latest_versions(frames.select("frame_id", "ingested_at", "estado"))
    return latest.select("frame_id", "estado", encode_label("estado").alias("label"))


def invalid_reason(length: int = PIXELS_PER_FRAME):
    """Why a cleaned frame cannot be used for training; null when it can."""
    px = F.col("pixels")
    return (F.when(px.isNull(), F.lit("pixels missing"))
            .when(F.size(px) != F.lit(length), F.lit("pixel count differs"))
            .when(F.exists(px, lambda x: x.isNull()), F.lit("null pixel"))
            .when(F.col("captured_at").isNull(), F.lit("capture time missing"))
            .when(F.col("label").isNull(), F.lit("label missing")))


def clean_labelled_frames(frames: DataFrame, length: int = PIXELS_PER_FRAME) -> DataFrame:
    """Current version of every frame with its 0/1 label and a ``valid`` training flag."""
    latest = latest_versions(frames).withColumn("label", encode_label("estado"))
    return latest.select(
        "frame_id", "camera_id", "captured_at", "ingested_at", "estado", "label",
        invalid_reason(length).isNull().alias("valid"), "pixels")


def split_clean_frames(frames: DataFrame, length: int = PIXELS_PER_FRAME) -> tuple[DataFrame, DataFrame]:
    """(usable frames, rejected frames with a ``reason`` column)."""
    latest = latest_versions(frames).withColumn("label", encode_label("estado"))
    tagged = latest.withColumn("reason", invalid_reason(length))
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("valid", F.lit(True))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def write_clean_frames(frames: DataFrame, out_dir: str, length: int = PIXELS_PER_FRAME,
                       mode: str = "errorifexists") -> tuple[str, str]:
    """Write the cleaned table and the rejected frames (with reason) as two Parquet folders."""
    good, bad = split_clean_frames(frames, length)
    clean_path, rejected_path = f"{out_dir}/clean_frames", f"{out_dir}/rejected_frames"
    good.write.mode(mode).parquet(clean_path)
    bad.write.mode(mode).parquet(rejected_path)
    return clean_path, rejected_path


def training_frames(frames: DataFrame, length: int = PIXELS_PER_FRAME, needs_time: bool = True) -> DataFrame:
    """Cleaned frames fit for model input: non-null label, exactly ``length`` non-null pixels.

    Feature sets with time features also need a capture time; for pixels alone pass ``needs_time=False``.
    """
    cleaned = latest_versions(frames).withColumn("label", encode_label("estado"))
    usable = cleaned.where(F.col("label").isNotNull() & all_present("pixels", length))
    return usable.where(F.col("captured_at").isNotNull()) if needs_time else usable


def with_time_features(df: DataFrame, ts: str = "captured_at") -> DataFrame:
    """Add hour, minute, hora_num (seconds since the epoch) and claro (daylight class)."""
    return df.withColumns({
        "hour": hour_of(ts),
        "minute": minute_of(ts),
        "hora_num": seconds_since_epoch(ts),
    }).withColumn("claro", daylight_bucket("hour"))


FEATURE_SETS = {
    # pixels only
    "pixels": [],
    # pixels, then hour and minute of capture
    "pixels_hm": ["hour", "minute"],
    # pixels, then seconds since the epoch, hour and minute
    "pixels_time": ["hora_num", "hour", "minute"],
    # pixels, then the daylight class
    "pixels_daylight": ["claro"],
}


def feature_array(feature_set: str) -> F.Column:
    """Model input array for a named feature set: the pixels followed by the set's time features."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; expected one of {sorted(FEATURE_SETS)}")
    extras = FEATURE_SETS[feature_set]
    if not extras:
        return F.col("pixels")
    return F.concat(F.col("pixels"), F.array(*[F.col(c).cast("double") for c in extras]))


def assemble_features(frames: DataFrame, feature_set: str = "pixels_hm",
                      length: int = PIXELS_PER_FRAME) -> DataFrame:
    """(frame_id, label, features) for training-ready frames under a named feature set."""
    usable = with_time_features(training_frames(frames, length))
    return usable.select("frame_id", "label", feature_array(feature_set).alias("features"))
