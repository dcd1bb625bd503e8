"""Jobs that evaluate saved model scores and write prediction and leaderboard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.functions.labels import threshold_class as _threshold
from framelab.functions.math import log_loss_term
from framelab.operators import crossval, evaluation
from framelab.sources import sinks
from framelab.sources.tables import Tables
from framelab.plans.preparation import LABEL_SQL, LATEST_FRAMES_SQL

# Latest score per normalized model and frame within one split, as DuckDB SQL.
LATEST_SCORES_SQL = """
SELECT lower(trim(model)) AS model, frame_id, prob FROM model_scores WHERE split = '{split}'
QUALIFY row_number() OVER (PARTITION BY lower(trim(model)), frame_id
                           ORDER BY scored_at DESC, prob DESC NULLS LAST) = 1
"""

SCORED_LABELS_SQL = f"""
SELECT s.model, s.frame_id, s.prob, f.label
FROM ({LATEST_SCORES_SQL}) s
JOIN (SELECT frame_id, {LABEL_SQL} AS label FROM ({LATEST_FRAMES_SQL})) f ON s.frame_id = f.frame_id
WHERE s.prob IS NOT NULL AND f.label IS NOT NULL
"""


def _scored(spark: SparkSession, tables_dir: str, split: str, **kw) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluation.scored_labels(t.model_scores, t.frames, split, **kw)


def threshold_class(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted class of every saved score row: 1 when prob is strictly above the threshold."""
    ms = Tables(spark, tables_dir).model_scores
    return ms.select("model", "frame_id", "split", "prob", _threshold("prob", threshold).alias("predicted"))


THRESHOLD_CLASS_SQL = """
SELECT model, frame_id, split, prob, CAST(prob > 0.5 AS INTEGER) AS predicted FROM model_scores
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted-by-actual counts of every model on its validation rows, four cells per model."""
    return evaluation.confusion_counts(_scored(spark, tables_dir, "validation"))


_CELLS_SQL = SCORED_LABELS_SQL.format(split="validation")
CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_CELLS_SQL}),
m AS (SELECT DISTINCT model FROM s),
g AS (SELECT m.model, p.predicted, a.actual FROM m, (VALUES (0), (1)) p(predicted), (VALUES (0), (1)) a(actual))
SELECT g.model, CAST(g.predicted AS INTEGER) AS predicted, CAST(g.actual AS INTEGER) AS actual,
       CAST(count(s.frame_id) AS BIGINT) AS n
FROM g LEFT JOIN s ON s.model = g.model AND CAST(s.prob > 0.5 AS INTEGER) = g.predicted AND s.label = g.actual
GROUP BY ALL
"""


def confusion_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion cells as shares of each actual class."""
    return evaluation.confusion_shares(_scored(spark, tables_dir, "validation"))


CONFUSION_SHARES_SQL = f"""
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model, actual), 0) AS share FROM ({CONFUSION_MATRIX_SQL})
"""


def log_loss(spark: SparkSession, tables_dir: str, model: str = "net_1", split: str = "validation",
             eps: float = 1e-15) -> DataFrame:
    """Mean clipped log loss of one model's latest scores on one split."""
    scored = _scored(spark, tables_dir, split, models=[model])
    return evaluation.log_loss(scored, eps)


def _loss_sql(eps: str) -> str:
    p = f"least(greatest(prob, {eps}), 1 - {eps})"
    return f"-(label * ln({p}) + (1 - label) * ln(1 - {p}))"


LOG_LOSS_SQL = f"""
SELECT count(*) AS n, avg({_loss_sql('1e-15')}) AS log_loss
FROM ({SCORED_LABELS_SQL.format(split='validation')}) WHERE model = 'net_1'
"""


def log_loss_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training log loss of every saved model."""
    scored_in_training = Tables(spark, tables_dir).model_scores.where(F.col("split") == "train")
    return evaluation.log_loss_by_model(_scored(spark, tables_dir, "train"),
                                        models=evaluation.model_names(scored_in_training))


LOG_LOSS_BY_MODEL_SQL = f"""
SELECT m.model, count(s.prob) AS n, avg({_loss_sql('1e-15')}) AS log_loss
FROM (SELECT DISTINCT lower(trim(model)) AS model FROM model_scores WHERE split = 'train') m
LEFT JOIN ({SCORED_LABELS_SQL.format(split='train')}) s ON m.model = s.model GROUP BY m.model
"""


def penalized_log_loss(spark: SparkSession, tables_dir: str, lam: float = 0.1) -> DataFrame:
    """Training log loss plus lam times the squared saved weights, per model."""
    t = Tables(spark, tables_dir)
    return evaluation.penalized_log_loss(_scored(spark, tables_dir, "train"), t.coefficients, lam,
                                         models=evaluation.model_names(t.model_scores))


PENALIZED_LOG_LOSS_SQL = f"""
WITH l AS ({LOG_LOSS_BY_MODEL_SQL}),
p AS (SELECT lower(trim(model)) AS model, 0.1 * sum(CASE WHEN pos >= 1 THEN coef * coef ELSE 0 END) AS penalty
      FROM coefficients GROUP BY 1)
SELECT p.model, l.log_loss, p.penalty, l.log_loss + p.penalty AS penalized_log_loss
FROM p LEFT JOIN l ON l.model = p.model
WHERE p.model IN (SELECT lower(trim(model)) FROM model_scores)
"""


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of validation frames each model classifies correctly."""
    return evaluation.accuracy_by_model(_scored(spark, tables_dir, "validation"))


ACCURACY_SQL = f"""
SELECT model, count(*) AS n, avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy
FROM ({SCORED_LABELS_SQL.format(split='validation')}) GROUP BY model
"""


def rank_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of all models by validation cross-entropy, then accuracy."""
    board = evaluation.leaderboard(_scored(spark, tables_dir, "validation"))
    return board.select("rank", "model", "bce", "accuracy")


_BOARD_SQL = f"""
SELECT model, count(*) AS n, avg({_loss_sql('1e-7')}) AS bce,
       avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy
FROM ({SCORED_LABELS_SQL.format(split='validation')}) {{where}} GROUP BY model
"""
RANK_MODELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bce, accuracy, model) AS INTEGER) AS rank, model, bce, accuracy
FROM ({_BOARD_SQL.format(where='')})
"""


def network_leaderboard(spark: SparkSession, tables_dir: str, path: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Leaderboard of the saved network models ('net_' names), written as CSV with its rank column."""
    board = evaluation.leaderboard(_scored(spark, tables_dir, "validation", prefix="net_"))
    return sinks.written_metrics(board, path, overwrite)


NETWORK_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bce, accuracy, model) AS INTEGER) AS rank, model, n, bce, accuracy
FROM ({_BOARD_SQL.format(where="WHERE starts_with(model, 'net_')")})
"""


BIND_MODELS = ("linear_2", "linear_6", "linear_10", "linear_14")


def bind_predictions(spark: SparkSession, tables_dir: str, models: tuple[str, ...] = BIND_MODELS,
                     split: str = "train") -> DataFrame:
    """Probabilities of several models side by side for the frames all of them scored."""
    return evaluation.bind_predictions(Tables(spark, tables_dir).model_scores, list(models), split)


BIND_PREDICTIONS_SQL = f"""
WITH s AS ({LATEST_SCORES_SQL.format(split='train')})
SELECT frame_id,
       max(prob) FILTER (WHERE model = 'linear_2') AS linear_2,
       max(prob) FILTER (WHERE model = 'linear_6') AS linear_6,
       max(prob) FILTER (WHERE model = 'linear_10') AS linear_10,
       max(prob) FILTER (WHERE model = 'linear_14') AS linear_14
FROM s WHERE model IN ('linear_2', 'linear_6', 'linear_10', 'linear_14')
GROUP BY frame_id HAVING count(DISTINCT model) = 4
"""


def model_predictions(spark: SparkSession, tables_dir: str, model: str = "net_1", split: str = "test") -> DataFrame:
    """(id, estado): one model's latest saved probability per frame of a split."""
    latest = evaluation.latest_scores(Tables(spark, tables_dir).model_scores, split, [model])
    return latest.select(F.col("frame_id").alias("id"), F.col("prob").alias("estado"))


def write_predictions(spark: SparkSession, tables_dir: str, model: str = "net_1", split: str = "test",
                      path: str | None = None, overwrite: bool = False) -> DataFrame:
    """One model's saved probabilities for a split as an ``id,estado`` CSV, read back from its files."""
    return sinks.written_predictions(model_predictions(spark, tables_dir, model, split), path, overwrite)


WRITE_PREDICTIONS_SQL = f"""
SELECT frame_id AS id, prob AS estado FROM ({LATEST_SCORES_SQL.format(split='test')}) WHERE model = 'net_1'
"""


def submission_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default submission: every frame to score with probability one half."""
    sf = Tables(spark, tables_dir).score_frames
    return sf.select(F.col("frame_id").alias("id"), F.lit(0.5).alias("estado"))


SUBMISSION_TEMPLATE_SQL = "SELECT frame_id AS id, 0.5 AS estado FROM score_frames"


def score_submission(spark: SparkSession, tables_dir: str, model: str = "linear_10",
                     path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Submission file from one saved model: its latest test probability per frame, 0.5 where it has none."""
    t = Tables(spark, tables_dir)
    latest = evaluation.latest_scores(t.model_scores, "test", [model]).select("frame_id", "prob")
    sub = (t.score_frames.select("frame_id").join(latest, "frame_id", "left")
           .select(F.col("frame_id").alias("id"), F.coalesce(F.col("prob"), F.lit(0.5)).alias("estado")))
    return sinks.written_predictions(sub, path, overwrite)


SCORE_SUBMISSION_SQL = f"""
SELECT f.frame_id AS id, coalesce(s.prob, 0.5) AS estado
FROM score_frames f
LEFT JOIN ({LATEST_SCORES_SQL.format(split='test')}) s ON s.frame_id = f.frame_id AND s.model = 'linear_10'
"""


def union_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model metrics from saved scores and from cross-validation stacked in one table.

    Models with only saved scores get null cross-validation columns and vice versa,
    as ``unionByName(allowMissingColumns=True)`` pads what a side lacks.
    """
    t = Tables(spark, tables_dir)
    scored = evaluation.log_loss_by_model(_scored(spark, tables_dir, "train")).select(
        "model", F.col("log_loss").alias("train_log_loss"))
    curve = crossval.cv_curve(t.fold_deviances)
    cv = crossval.cv_deviance(curve, "1se").select("model", "cv_deviance", "cv_log_loss")
    return scored.unionByName(cv, allowMissingColumns=True).groupBy("model").agg(
        F.max("train_log_loss").alias("train_log_loss"), F.max("cv_deviance").alias("cv_deviance"),
        F.max("cv_log_loss").alias("cv_log_loss"))


def write_metrics(spark: SparkSession, tables_dir: str, path: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """The overall validation leaderboard as a CSV file with a leading rank column, read back from its files."""
    return sinks.written_metrics(evaluation.leaderboard(_scored(spark, tables_dir, "validation")), path, overwrite)



def _validation_with_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores with labels, plus the capture time and camera of the frame's current version."""
    t = Tables(spark, tables_dir)
    scored = evaluation.scored_labels(t.model_scores, t.frames, "validation")
    from framelab.operators.frames import latest_versions
    info = latest_versions(t.frames.select("frame_id", "camera_id", "captured_at", "ingested_at", "estado"))
    return scored.join(info.select("frame_id", "camera_id", "captured_at"), "frame_id")


def accuracy_by_daylight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation accuracy and cross-entropy of every model per daylight class of the capture hour.

    Night frames are darker; this shows whether a model's errors concentrate there.
    Frames without a capture time form the null class.
    """
    from framelab.functions.time import daylight_bucket as bucket, hour_of
    rows = _validation_with_frames(spark, tables_dir).withColumn("claro", bucket(hour_of("captured_at")))
    correct = ((F.col("prob") > 0.5).cast("int") == F.col("label")).cast("double")
    return rows.groupBy("model", "claro").agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"),
        F.avg(log_loss_term("label", "prob", 1e-7)).alias("bce"))


ACCURACY_BY_DAYLIGHT_SQL = f"""
WITH s AS ({SCORED_LABELS_SQL.format(split='validation')}),
f AS (SELECT frame_id, captured_at FROM ({LATEST_FRAMES_SQL}))
SELECT s.model, CAST(CASE WHEN captured_at IS NULL THEN NULL
     WHEN hour(captured_at) <= 5 THEN -1 WHEN hour(captured_at) <= 9 THEN 0
     WHEN hour(captured_at) <= 16 THEN 1 WHEN hour(captured_at) <= 18 THEN 0 ELSE -1 END AS INTEGER) AS claro,
       count(*) AS n, avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy,
       avg({_loss_sql('1e-7')}) AS bce
FROM s JOIN f ON s.frame_id = f.frame_id GROUP BY ALL
"""


def accuracy_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation accuracy and cross-entropy of every model per camera, to find cameras a model fails on."""
    rows = _validation_with_frames(spark, tables_dir)
    correct = ((F.col("prob") > 0.5).cast("int") == F.col("label")).cast("double")
    return rows.groupBy("model", "camera_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"),
        F.avg(log_loss_term("label", "prob", 1e-7)).alias("bce"))


ACCURACY_BY_CAMERA_SQL = f"""
WITH s AS ({SCORED_LABELS_SQL.format(split='validation')}),
f AS (SELECT frame_id, camera_id FROM ({LATEST_FRAMES_SQL}))
SELECT s.model, f.camera_id, count(*) AS n, avg(CAST(CAST(prob > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy,
       avg({_loss_sql('1e-7')}) AS bce
FROM s JOIN f ON s.frame_id = f.frame_id GROUP BY ALL
"""
