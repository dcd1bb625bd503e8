"""Jobs that clean, label, number, split and describe the labelled and unlabelled frames.

Every job takes the session and the folder holding the Parquet tables.  Where a job's
result is fully determined, a DuckDB query stating it sits beside the job as
``<NAME>_SQL``; the tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.functions.arrays import select_ranges as _select_ranges
from framelab.functions.labels import encode_label as _encode_label
from framelab.functions.time import daylight_bucket as _daylight
from framelab.functions.time import hour_of, minute_of, seconds_of_day, seconds_since_epoch
from framelab.operators import frames as fr
from framelab.operators import sampling
from framelab.operators.numbering import number_rows
from framelab.session import new_folder
from framelab.sources.tables import Tables

# Current version of every labelled frame, as DuckDB SQL shared by the statements below.
LATEST_FRAMES_SQL = """
SELECT * FROM frames
QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY ingested_at DESC, estado DESC NULLS LAST) = 1
"""

LABEL_SQL = "CAST(CASE WHEN estado IS NULL THEN NULL WHEN estado = 'abierta' THEN 0 ELSE 1 END AS INTEGER)"
CLARO_SQL = """CAST(CASE WHEN captured_at IS NULL THEN NULL
     WHEN hour(captured_at) <= 5 THEN -1 WHEN hour(captured_at) <= 9 THEN 0
     WHEN hour(captured_at) <= 16 THEN 1 WHEN hour(captured_at) <= 18 THEN 0 ELSE -1 END AS INTEGER)"""
HORA_NUM_SQL = "CAST(floor(epoch_us(captured_at) / 1000000.0) AS BIGINT)"


def clean_labelled_frames(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Current version of every labelled frame with its label and a training-validity flag.

    The frames fit for training and the rejected ones, with the reason, are written as two tables
    below ``out_dir`` (a fresh folder by default); the result is read from both.
    """
    folder = out_dir or new_folder(spark, "frames")
    paths = fr.write_clean_frames(Tables(spark, tables_dir).frames, folder, mode="overwrite" if overwrite else "errorifexists")
    good, bad = (spark.read.parquet(path) for path in paths)
    columns = ["frame_id", "camera_id", "captured_at", "ingested_at", "estado", "label", "valid", "pixels"]
    return good.select(columns).unionByName(bad.withColumn("valid", F.lit(False)).select(columns))


CLEAN_LABELLED_FRAMES_SQL = f"""
SELECT frame_id, camera_id, captured_at, ingested_at, estado, {LABEL_SQL} AS label,
       coalesce(pixels IS NOT NULL AND len(pixels) = 1200 AND list_count(pixels) = 1200
                AND captured_at IS NOT NULL AND estado IS NOT NULL, false) AS valid,
       pixels
FROM ({LATEST_FRAMES_SQL})
"""


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 target for every frames row (1 = not open), repeats kept."""
    frames = Tables(spark, tables_dir).frames
    return frames.select("frame_id", "ingested_at", "estado", _encode_label("estado").alias("label"))


ENCODE_LABEL_SQL = f"SELECT frame_id, ingested_at, estado, {LABEL_SQL} AS label FROM frames"


def derive_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, hour, minute, seconds since the epoch and daylight class of every cleaned frame."""
    latest = fr.latest_versions(Tables(spark, tables_dir).frames.drop("pixels"))
    return fr.with_time_features(latest).select(
        "frame_id", _encode_label("estado").alias("label"), "hour", "minute", "hora_num", "claro")


DERIVE_TIME_FEATURES_SQL = f"""
SELECT frame_id, {LABEL_SQL} AS label, CAST(hour(captured_at) AS INTEGER) AS hour,
       CAST(minute(captured_at) AS INTEGER) AS minute, {HORA_NUM_SQL} AS hora_num, {CLARO_SQL} AS claro
FROM ({LATEST_FRAMES_SQL})
"""


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and minute of capture of every frame to score."""
    sf = Tables(spark, tables_dir).score_frames
    return sf.select("frame_id", hour_of("captured_at").alias("hour"), minute_of("captured_at").alias("minute"))


TIME_PARTS_SQL = """
SELECT frame_id, CAST(hour(captured_at) AS INTEGER) AS hour, CAST(minute(captured_at) AS INTEGER) AS minute
FROM score_frames
"""


def time_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture time as seconds since the epoch and as seconds since midnight."""
    sf = Tables(spark, tables_dir).score_frames
    return sf.select("frame_id", seconds_since_epoch("captured_at").alias("hora_num"),
                     seconds_of_day("captured_at").alias("tod_seconds"))


TIME_NUMERIC_SQL = f"""
SELECT frame_id, {HORA_NUM_SQL} AS hora_num,
       CAST(3600 * hour(captured_at) + 60 * minute(captured_at) + second(captured_at) AS INTEGER) AS tod_seconds
FROM score_frames
"""


def daylight_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal daylight class (-1 night, 0 twilight, 1 day) of every frame to score."""
    sf = Tables(spark, tables_dir).score_frames
    return sf.select("frame_id", _daylight(hour_of("captured_at")).alias("claro"))


DAYLIGHT_BUCKET_SQL = f"SELECT frame_id, {CLARO_SQL} AS claro FROM score_frames"

DEFAULT_RANGES = ((1, 40), (1161, 1200))


def select_ranges(spark: SparkSession, tables_dir: str,
                  ranges: Sequence[tuple[int, int]] = DEFAULT_RANGES) -> DataFrame:
    """Chosen 1-based inclusive pixel ranges (default: the top and bottom image rows)."""
    sf = Tables(spark, tables_dir).score_frames
    return sf.select("frame_id", _select_ranges("pixels", ranges).alias("kept"))


SELECT_RANGES_SQL = """
SELECT frame_id, CASE WHEN pixels IS NOT NULL THEN list_concat(pixels[1:40], pixels[1161:1200]) END AS kept
FROM score_frames
"""


def assemble_features(spark: SparkSession, tables_dir: str, feature_set: str = "pixels_hm") -> DataFrame:
    """Model input arrays for a named feature set over training-ready frames."""
    return fr.assemble_features(Tables(spark, tables_dir).frames, feature_set)


ASSEMBLE_FEATURES_SQL = f"""
SELECT frame_id, {LABEL_SQL} AS label,
       list_concat(pixels, [CAST(hour(captured_at) AS DOUBLE), CAST(minute(captured_at) AS DOUBLE)]) AS features
FROM ({LATEST_FRAMES_SQL})
WHERE estado IS NOT NULL AND captured_at IS NOT NULL AND pixels IS NOT NULL
  AND len(pixels) = 1200 AND list_count(pixels) = 1200
"""


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free row numbers of all frames rows in (frame_id, ingested_at) order."""
    frames = Tables(spark, tables_dir).frames.select("frame_id", "ingested_at")
    return number_rows(frames, ["frame_id", "ingested_at"], "row_id").select("row_id", "frame_id", "ingested_at")


ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY frame_id, ingested_at) AS row_id, frame_id, ingested_at FROM frames
"""


def scan_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames to score with gap-free ids in frame_id order."""
    sf = Tables(spark, tables_dir).score_frames.select("frame_id", "captured_at", "pixels")
    return number_rows(sf, ["frame_id"], "id").select("id", "frame_id", "captured_at", "pixels")


SCAN_UNLABELLED_SQL = """
SELECT row_number() OVER (ORDER BY frame_id) AS id, frame_id, captured_at, pixels FROM score_frames
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct frames, shortest and longest pixel arrays and null-array count."""
    frames = Tables(spark, tables_dir).frames
    return frames.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("frame_id").alias("n_frames"),
        F.min(F.size("pixels")).cast("int").alias("min_len"),
        F.max(F.size("pixels")).cast("int").alias("max_len"),
        F.count(F.when(F.col("pixels").isNull(), 1)).alias("n_null_pixels"))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT frame_id) AS n_frames, CAST(min(len(pixels)) AS INTEGER) AS min_len,
       CAST(max(len(pixels)) AS INTEGER) AS max_len, count(*) FILTER (WHERE pixels IS NULL) AS n_null_pixels
FROM frames
"""


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cleaned frames per label value (null labels not counted)."""
    labels = fr.frame_labels(Tables(spark, tables_dir).frames)
    return labels.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


CLASS_COUNTS_SQL = f"""
SELECT {LABEL_SQL} AS label, count(*) AS n FROM ({LATEST_FRAMES_SQL}) WHERE estado IS NOT NULL GROUP BY 1
"""


def lookup_frames(spark: SparkSession, tables_dir: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Frames to score with the given ids (default: the smallest and the largest frame_id)."""
    sf = Tables(spark, tables_dir).score_frames
    if ids is None:
        bounds = sf.agg(F.min("frame_id").alias("lo"), F.max("frame_id").alias("hi"))
        return sf.where((F.col("frame_id") == bounds.select("lo").scalar())
                        | (F.col("frame_id") == bounds.select("hi").scalar()))
    return sf.where(F.col("frame_id").isin(*[int(i) for i in ids]))


LOOKUP_FRAMES_SQL = """
SELECT * FROM score_frames
WHERE frame_id = (SELECT min(frame_id) FROM score_frames) OR frame_id = (SELECT max(frame_id) FROM score_frames)
"""


def holdout_split(spark: SparkSession, tables_dir: str, fraction: float = sampling.HOLDOUT_FRACTION,
                  seed: int = sampling.HOLDOUT_SEED) -> DataFrame:
    """Exact-size seeded train/validation split of the labelled frames."""
    ids = sampling.labelled_frame_ids(Tables(spark, tables_dir).frames)
    return sampling.holdout_split(ids, fraction, seed)


def assign_folds(spark: SparkSession, tables_dir: str, k: int = sampling.FOLD_COUNT,
                 seed: int = sampling.FOLD_SEED) -> DataFrame:
    """Seeded cross-validation folds 1..k of near-equal size over the labelled frames."""
    ids = sampling.labelled_frame_ids(Tables(spark, tables_dir).frames)
    return sampling.assign_folds(ids, k, seed)


def _cleaned_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = Tables(spark, tables_dir).frames.select("frame_id", "camera_id", "captured_at", "ingested_at", "estado")
    return fr.latest_versions(frames).select("frame_id", "camera_id", "captured_at", "estado")


def rows_in_sample(spark: SparkSession, tables_dir: str, model: str = "net_1") -> DataFrame:
    """Cleaned frames the model trained on (it scored them with split 'train')."""
    return sampling.rows_in_sample(_cleaned_narrow(spark, tables_dir), Tables(spark, tables_dir).model_scores, model)


def rows_not_in_sample(spark: SparkSession, tables_dir: str, model: str = "net_1") -> DataFrame:
    """Cleaned frames the model did not train on, including frames it never scored."""
    return sampling.rows_not_in_sample(_cleaned_narrow(spark, tables_dir),
                                       Tables(spark, tables_dir).model_scores, model)


IN_SAMPLE_SQL = """
SELECT frame_id, camera_id, captured_at, estado FROM ({latest})
WHERE frame_id {neg}IN (SELECT frame_id FROM model_scores
                        WHERE lower(trim(model)) = 'net_1' AND split = 'train')
"""
ROWS_IN_SAMPLE_SQL = IN_SAMPLE_SQL.format(latest=LATEST_FRAMES_SQL, neg="")
ROWS_NOT_IN_SAMPLE_SQL = IN_SAMPLE_SQL.format(latest=LATEST_FRAMES_SQL, neg="NOT ")


def union_splits(spark: SparkSession, tables_dir: str, model: str = "net_1") -> DataFrame:
    """A model's training score rows followed by its validation rows, repeats kept."""
    return sampling.union_splits(Tables(spark, tables_dir).model_scores, model)


UNION_SPLITS_SQL = """
SELECT frame_id, split, prob FROM model_scores
WHERE lower(trim(model)) = 'net_1' AND split IN ('train', 'validation')
"""


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose copies carry both labels: re-ingestions that corrected (or contradicted) the state.

    One row per such frame: number of rows, distinct ingestion times, and the label of
    the current version.  A single ``groupBy(frame_id)`` with map-side partial
    aggregation, so a frame copied many times does not gather its copies in one task.
    """
    frames = Tables(spark, tables_dir).frames.select("frame_id", "ingested_at", "estado")
    label = _encode_label("estado")
    per_frame = frames.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ingested_at").alias("n_versions"),
        F.max(label).alias("_hi"), F.min(label).alias("_lo"),
        F.max_by(label, F.struct("ingested_at", "estado")).alias("current_label"))
    return per_frame.where((F.col("_hi") == 1) & (F.col("_lo") == 0)).select(
        "frame_id", "n_rows", "n_versions", "current_label")


LABEL_CORRECTIONS_SQL = f"""
WITH l AS (SELECT frame_id, ingested_at, estado, {LABEL_SQL} AS label FROM frames),
cur AS (SELECT frame_id, label AS current_label FROM l
        QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY ingested_at DESC, estado DESC NULLS LAST) = 1)
SELECT l.frame_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions, cur.current_label
FROM l JOIN cur ON l.frame_id = cur.frame_id
GROUP BY l.frame_id, cur.current_label HAVING max(label) = 1 AND min(label) = 0
"""
