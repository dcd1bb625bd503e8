"""Jobs over saved linear-model weights and cross-validation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.functions.labels import model_key
from framelab.operators import coefficients as co
from framelab.operators import crossval, evaluation
from framelab.plans.scoring import LOG_LOSS_BY_MODEL_SQL
from framelab.sources import sinks
from framelab.sources.tables import Tables


def coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved weights of each linear model without the intercept."""
    return co.coefficient_table(Tables(spark, tables_dir).coefficients)


COEFFICIENT_TABLE_SQL = "SELECT model, CAST(pos AS INTEGER) AS pos, coef FROM coefficients WHERE pos >= 1"


def nonzero_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features each linear model selected, with their weights."""
    return co.nonzero_coefficients(Tables(spark, tables_dir).coefficients)


NONZERO_COEFFICIENTS_SQL = COEFFICIENT_TABLE_SQL + " AND coef <> 0"


def dense_coefficients(spark: SparkSession, tables_dir: str, p: int = 1200) -> DataFrame:
    """Every model's weights scattered into positions 1..p, zeros where none is stored."""
    return co.dense_coefficients(Tables(spark, tables_dir).coefficients, p)


DENSE_COEFFICIENTS_SQL = """
SELECT m.model, CAST(r.pos AS INTEGER) AS pos, coalesce(c.coef, 0.0) AS coef
FROM (SELECT DISTINCT model FROM coefficients) m CROSS JOIN range(1, 1201) r(pos)
LEFT JOIN coefficients c ON c.model = m.model AND c.pos = r.pos
"""


def dot_product(spark: SparkSession, tables_dir: str, model: str = "linear_2") -> DataFrame:
    """Linear score of every frame to score under a model's saved weights."""
    t = Tables(spark, tables_dir)
    return co.linear_scores(t.score_frames, t.coefficients, model)


_SCORE_DUCK = """
WITH w AS (SELECT pos, coef FROM coefficients WHERE model = 'linear_2'),
b AS (SELECT coalesce((SELECT max(coef) FROM w WHERE pos = 0), 0.0) AS b0),
px AS (SELECT frame_id, pixels, generate_subscripts(pixels, 1) AS pos, unnest(pixels) AS v
       FROM score_frames WHERE pixels IS NOT NULL AND len(pixels) >= 1200),
s AS (SELECT px.frame_id, sum(CASE WHEN coalesce(w.coef, 0) = 0 THEN 0.0 ELSE w.coef * px.v END) AS dot,
             bool_or(w.coef <> 0 AND px.v IS NULL) AS holed
      FROM px LEFT JOIN w ON w.pos = px.pos AND w.pos BETWEEN 1 AND 1200 GROUP BY px.frame_id)
SELECT f.frame_id, CASE WHEN s.frame_id IS NULL OR s.holed THEN NULL ELSE b.b0 + s.dot END AS score
FROM score_frames f CROSS JOIN b LEFT JOIN s ON s.frame_id = f.frame_id
"""
DOT_PRODUCT_SQL = _SCORE_DUCK


def score_linear(spark: SparkSession, tables_dir: str, model: str = "linear_2") -> DataFrame:
    """Probability that the door is not open, from a linear model's saved weights."""
    t = Tables(spark, tables_dir)
    return co.linear_probabilities(t.score_frames, t.coefficients, model)


SCORE_LINEAR_SQL = f"SELECT frame_id, 1.0 / (1.0 + exp(-score)) AS prob FROM ({_SCORE_DUCK})"


def cv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation curve per model and penalty step."""
    return crossval.cv_curve(Tables(spark, tables_dir).fold_deviances)


CV_CURVE_SQL = """
WITH d AS (SELECT *, CASE WHEN deviance IS NOT NULL THEN CAST(n_rows AS DOUBLE) END AS w FROM fold_deviances),
m AS (SELECT model, step, max("lambda") AS "lambda", CAST(count(deviance) AS INTEGER) AS n_folds,
             sum(w * deviance) / sum(w) AS cvm, sum(w) AS sw FROM d GROUP BY model, step),
v AS (SELECT m.model, m.step, m."lambda", m.n_folds, m.cvm,
             CASE WHEN m.n_folds >= 2 THEN sqrt(sum(d.w * (d.deviance - m.cvm) ^ 2) / m.sw / (m.n_folds - 1)) END AS cvsd
      FROM m JOIN d ON d.model = m.model AND d.step = m.step
      GROUP BY m.model, m.step, m."lambda", m.n_folds, m.cvm, m.sw)
SELECT model, CAST(step AS INTEGER) AS step, "lambda", n_folds, cvm, cvsd, cvm + cvsd AS cvup, cvm - cvsd AS cvlo FROM v
"""


def select_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best penalty and the strongest penalty within one standard error, per model."""
    return crossval.select_lambda(crossval.cv_curve(Tables(spark, tables_dir).fold_deviances))


SELECT_LAMBDA_SQL = f"""
WITH c AS ({CV_CURVE_SQL}),
v AS (SELECT * FROM c WHERE cvm IS NOT NULL),
b AS (SELECT model, min(cvm) AS cvm_min FROM v GROUP BY model),
bm AS (SELECT v.model, b.cvm_min, max(v."lambda") AS lambda_min, arg_max(v.cvsd, v."lambda") AS cvsd_min
       FROM v JOIN b ON v.model = b.model AND v.cvm = b.cvm_min GROUP BY v.model, b.cvm_min),
se AS (SELECT v.model, max(v."lambda") AS l1 FROM v JOIN bm ON v.model = bm.model
       WHERE bm.cvsd_min IS NOT NULL AND v.cvm <= bm.cvm_min + bm.cvsd_min GROUP BY v.model)
SELECT bm.model, bm.lambda_min, coalesce(se.l1, bm.lambda_min) AS lambda_1se, bm.cvm_min, bm.cvsd_min
FROM bm LEFT JOIN se ON se.model = bm.model
"""


def cv_deviance(spark: SparkSession, tables_dir: str, rule: str = "1se") -> DataFrame:
    """Cross-validated deviance and log loss of every model at its chosen penalty."""
    return crossval.cv_deviance(crossval.cv_curve(Tables(spark, tables_dir).fold_deviances), rule)


CV_DEVIANCE_SQL = f"""
WITH c AS ({CV_CURVE_SQL}), s AS ({SELECT_LAMBDA_SQL})
SELECT s.model, '1se' AS rule, s.lambda_1se AS "lambda", c.cvm AS cv_deviance, c.cvm / 2 AS cv_log_loss
FROM s JOIN c ON c.model = s.model AND c."lambda" = s.lambda_1se
"""


def linear_leaderboard(spark: SparkSession, tables_dir: str, path: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Training log loss and CV deviance (at lambda_1se) of every linear model, ranked by name
    and written as CSV."""
    t = Tables(spark, tables_dir)
    scored = evaluation.scored_labels(t.model_scores, t.frames, "train", prefix="linear_")
    train = evaluation.log_loss_by_model(scored).select("model", F.col("log_loss").alias("train_log_loss"))
    curve = crossval.cv_curve(t.fold_deviances.withColumn("model", model_key("model")))
    cv = crossval.cv_deviance(curve, "1se").select("model", "cv_deviance")
    names = (t.model_scores.select(model_key("model").alias("model"))
             .unionByName(t.fold_deviances.select(model_key("model").alias("model")))
             .where(F.col("model").startswith("linear_")).distinct())
    board = names.join(train, "model", "left").join(cv, "model", "left")
    board = board.select(F.row_number().over(Window.orderBy("model")).cast("int").alias("rank"),
                         "model", "train_log_loss", "cv_deviance")
    return sinks.written_metrics(board, path, overwrite)


LINEAR_LEADERBOARD_SQL = f"""
WITH names AS (SELECT DISTINCT model FROM (SELECT lower(trim(model)) AS model FROM model_scores
               UNION ALL SELECT lower(trim(model)) FROM fold_deviances) WHERE starts_with(model, 'linear_')),
l AS ({LOG_LOSS_BY_MODEL_SQL}), d AS ({CV_DEVIANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY names.model) AS INTEGER) AS rank, names.model,
       l.log_loss AS train_log_loss, d.cv_deviance
FROM names LEFT JOIN l ON l.model = names.model LEFT JOIN d ON d.model = names.model
"""
