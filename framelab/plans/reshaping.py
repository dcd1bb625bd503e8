"""Jobs that reshape pixel arrays, place pixels on the image grid and standardize frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.functions.arrays import all_present
from framelab.functions.labels import encode_label
from framelab.operators import frames as fr
from framelab.operators import reshape, stats
from framelab.operators.sampling import model_rows
from framelab.plans.preparation import LABEL_SQL, LATEST_FRAMES_SQL
from framelab.sources.csv_uploads import ingest_csv_uploads, pixel_names
from framelab.sources.tables import Tables


def unpivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pixel of every frame to score: (frame_id, pos, value)."""
    return reshape.unpivot_pixels(Tables(spark, tables_dir).score_frames)


UNPIVOT_FEATURES_SQL = """
SELECT frame_id, CAST(generate_subscripts(pixels, 1) AS INTEGER) AS pos, unnest(pixels) AS value
FROM score_frames WHERE pixels IS NOT NULL
"""


def pivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild pixel arrays from the long form; equals the original arrays."""
    long = reshape.unpivot_pixels(Tables(spark, tables_dir).score_frames)
    return reshape.pivot_pixels(long)


PIVOT_FEATURES_SQL = "SELECT frame_id, pixels FROM score_frames WHERE pixels IS NOT NULL AND len(pixels) > 0"


def image_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel at its image row and column (from 0), widths from the camera register."""
    t = Tables(spark, tables_dir)
    return reshape.image_grid(t.score_frames, t.cameras)


IMAGE_GRID_SQL = """
SELECT s.frame_id, CAST((k - 1) // c.width AS INTEGER) AS row, CAST((k - 1) % c.width AS INTEGER) AS col, value
FROM (SELECT frame_id, camera_id, generate_subscripts(pixels, 1) AS k, unnest(pixels) AS value
      FROM score_frames WHERE pixels IS NOT NULL) s
LEFT JOIN cameras c ON s.camera_id = c.camera_id
"""


def image_orient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel in plot coordinates: x = column + 1, y = height - row."""
    t = Tables(spark, tables_dir)
    return reshape.image_orient(t.score_frames, t.cameras)


IMAGE_ORIENT_SQL = """
SELECT s.frame_id, CAST((k - 1) % c.width + 1 AS INTEGER) AS x, CAST(c.height - (k - 1) // c.width AS INTEGER) AS y,
       value
FROM (SELECT frame_id, camera_id, generate_subscripts(pixels, 1) AS k, unnest(pixels) AS value
      FROM score_frames WHERE pixels IS NOT NULL) s
LEFT JOIN cameras c ON s.camera_id = c.camera_id
"""


def image_gray_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel mapped to 256 gray levels over its frame's own range."""
    return reshape.gray_levels(Tables(spark, tables_dir).score_frames)


IMAGE_GRAY_LEVELS_SQL = """
SELECT frame_id, CAST(pos AS INTEGER) AS pos,
       CAST(CASE WHEN v IS NULL THEN NULL WHEN hi = lo THEN 0
                 ELSE least(255, floor(256.0 * (v - lo) / (hi - lo))) END AS INTEGER) AS level
FROM (SELECT frame_id, generate_subscripts(pixels, 1) AS pos, unnest(pixels) AS v,
             list_min(pixels) AS lo, list_max(pixels) AS hi
      FROM score_frames WHERE pixels IS NOT NULL)
"""


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded frames with one column per pixel name, in the order of the first file's header.

    Files may list their pixels in another order: values follow their names.
    """
    csv_lines = Tables(spark, tables_dir).csv_lines
    typed, _ = ingest_csv_uploads(csv_lines)
    names = pixel_names(csv_lines)
    first = names.where(F.size("pixel_names") > 0).orderBy("file_name").first()
    return reshape.align_columns(typed.select("file_name", "line_no", "pixels"), names, first.pixel_names if first else [])


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample sd of every pixel position over the cleaned labelled frames."""
    latest = fr.latest_versions(Tables(spark, tables_dir).frames)
    return stats.feature_stats(latest)


FEATURE_STATS_DUCK = f"""
SELECT CAST(pos AS INTEGER) AS pos, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd
FROM (SELECT generate_subscripts(pixels, 1) AS pos, unnest(pixels) AS v
      FROM ({LATEST_FRAMES_SQL}) WHERE pixels IS NOT NULL)
WHERE v IS NOT NULL GROUP BY pos
"""
FEATURE_STATS_SQL = FEATURE_STATS_DUCK


def join_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-position training statistics attached to every pixel of the frames to score."""
    t = Tables(spark, tables_dir)
    st = stats.feature_stats(fr.latest_versions(t.frames))
    return stats.join_stats(reshape.unpivot_pixels(t.score_frames), st)


JOIN_STATS_SQL = f"""
SELECT l.frame_id, l.pos, l.value, s.mean, s.sd
FROM (SELECT frame_id, CAST(generate_subscripts(pixels, 1) AS INTEGER) AS pos, unnest(pixels) AS value
      FROM score_frames WHERE pixels IS NOT NULL) l
LEFT JOIN ({FEATURE_STATS_DUCK}) s ON l.pos = s.pos
"""


def z_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames to score standardized with statistics of the cleaned labelled frames."""
    t = Tables(spark, tables_dir)
    st = stats.feature_stats(fr.latest_versions(t.frames))
    scored = t.score_frames.where(F.col("pixels").isNotNull())
    return stats.standardize(scored, st).select("frame_id", "z")


_Z_LIST = """list_transform(list_zip(pixels, generate_series(1, len(pixels))),
    lambda e: CASE WHEN e[1] IS NULL OR st.sds[e[2]] IS NULL THEN NULL
              WHEN st.sds[e[2]] = 0 THEN 0.0
              ELSE (e[1] - st.means[e[2]]) / st.sds[e[2]] END)"""

Z_SCORE_SQL = f"""
WITH s AS ({FEATURE_STATS_DUCK}),
st AS (SELECT list(mean ORDER BY pos) AS means, list(sd ORDER BY pos) AS sds FROM
       (SELECT r.pos, s.mean, s.sd FROM range(1, 1201) r(pos) LEFT JOIN s ON s.pos = r.pos))
SELECT frame_id, {_Z_LIST} AS z
FROM score_frames, st WHERE pixels IS NOT NULL
"""


def _training_stats(t: Tables, model: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned training-ready frames, per-position stats over the model's training rows)."""
    usable = fr.latest_versions(t.frames).where(
        F.col("estado").isNotNull() & all_present("pixels", fr.PIXELS_PER_FRAME))
    train_ids = model_rows(t.model_scores, model, ("train",)).select("frame_id")
    train = usable.join(train_ids, "frame_id", "left_semi")
    return usable, stats.feature_stats(train)


def standardize_labelled(spark: SparkSession, tables_dir: str, model: str = "net_1") -> DataFrame:
    """Labelled frames of the model's training and validation rows, z-scored with training statistics only."""
    t = Tables(spark, tables_dir)
    usable, st = _training_stats(t, model)
    either = model_rows(t.model_scores, model, ("train", "validation")).select("frame_id")
    rows = usable.join(either, "frame_id", "left_semi")
    return stats.standardize(rows, st, width=fr.PIXELS_PER_FRAME).select(
        "frame_id", encode_label("estado").alias("label"), "z")


def standardize_unlabelled(spark: SparkSession, tables_dir: str, model: str = "net_1") -> DataFrame:
    """Complete frames to score, z-scored with the same training statistics."""
    t = Tables(spark, tables_dir)
    _, st = _training_stats(t, model)
    rows = t.score_frames.where(all_present("pixels", fr.PIXELS_PER_FRAME))
    return stats.standardize(rows, st, width=fr.PIXELS_PER_FRAME).select("frame_id", "z")


_TRAIN_STATS_DUCK = f"""
WITH usable AS (SELECT * FROM ({LATEST_FRAMES_SQL})
                WHERE estado IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = 1200 AND list_count(pixels) = 1200),
train AS (SELECT * FROM usable WHERE frame_id IN
          (SELECT frame_id FROM model_scores WHERE lower(trim(model)) = 'net_1' AND split = 'train')),
s AS (SELECT pos, avg(v) AS mean, stddev_samp(v) AS sd
      FROM (SELECT generate_subscripts(pixels, 1) AS pos, unnest(pixels) AS v FROM train) GROUP BY pos),
st AS (SELECT list(mean ORDER BY pos) AS means, list(sd ORDER BY pos) AS sds FROM
       (SELECT r.pos, s.mean, s.sd FROM range(1, 1201) r(pos) LEFT JOIN s ON s.pos = r.pos))
"""

STANDARDIZE_LABELLED_SQL = f"""
{_TRAIN_STATS_DUCK}
SELECT frame_id, {LABEL_SQL} AS label, {_Z_LIST} AS z
FROM usable, st
WHERE frame_id IN (SELECT frame_id FROM model_scores
                   WHERE lower(trim(model)) = 'net_1' AND split IN ('train', 'validation'))
"""

STANDARDIZE_UNLABELLED_SQL = f"""
{_TRAIN_STATS_DUCK}
SELECT frame_id, {_Z_LIST} AS z
FROM score_frames, st
WHERE pixels IS NOT NULL AND len(pixels) = 1200 AND list_count(pixels) = 1200
"""
