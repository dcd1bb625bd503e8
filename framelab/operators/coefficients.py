"""Saved linear-model weights: tables, dense vectors and scoring.

Weights are rows (model, pos, coef) with pos 0 the intercept and pos 1..p the features
in model input order.  For scoring, a model's weights become one row holding a dense
weight array (its size is the feature count, not the data size) that is broadcast
and joined to the frames on the model name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelab.functions.arrays import weighted_sum
from framelab.functions.labels import model_key, normalize_model_name
from framelab.functions.math import sigmoid


def coefficient_table(coefficients: DataFrame) -> DataFrame:
    """(model, pos, coef) without the intercept row, zero weights included."""
    return coefficients.where(F.col("pos") >= 1).select("model", F.col("pos").cast("int"), "coef")


def nonzero_coefficients(coefficients: DataFrame) -> DataFrame:
    """(model, pos, coef) of the selected features: pos >= 1 and a weight other than +-0."""
    return coefficient_table(coefficients).where(F.col("coef") != 0.0)


def dense_coefficients(coefficients: DataFrame, p: int = 1200) -> DataFrame:
    """(model, pos, coef) for pos 1..p of every model, 0.0 where no weight is stored."""
    models = coefficients.select("model").distinct()
    grid = models.select("model", F.explode(F.sequence(F.lit(1), F.lit(int(p)))).alias("pos"))
    stored = coefficient_table(coefficients).dropDuplicates(["model", "pos"])
    return (grid.join(stored, ["model", "pos"], "left")
            .select("model", F.col("pos").cast("int"), F.coalesce("coef", F.lit(0.0)).alias("coef")))


def weight_vectors(coefficients: DataFrame, p: int = 1200, models: list[str] | None = None) -> DataFrame:
    """(model, intercept, weights): one row per model, weights a dense array of length p."""
    rows = coefficients.withColumn("model", model_key("model"))
    if models is not None:
        rows = rows.where(F.col("model").isin(*[normalize_model_name(m) for m in models]))
    rows = rows.dropDuplicates(["model", "pos"])
    grouped = rows.groupBy("model").agg(
        F.coalesce(F.max(F.when(F.col("pos") == 0, F.col("coef"))), F.lit(0.0)).alias("intercept"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("pos").between(1, p), F.struct(F.col("pos").cast("int"), F.col("coef"))))).alias("_m"))
    return grouped.select(
        "model", "intercept",
        F.transform(F.sequence(F.lit(1), F.lit(int(p))),
                    lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0))).alias("weights"))


def linear_scores(frames: DataFrame, coefficients: DataFrame, model: str, p: int = 1200,
                  array_col: str = "pixels", keep: tuple[str, ...] = ()) -> DataFrame:
    """(frame_id, score) = intercept + weights . pixels; null for null, short or holed pixels where weighted.

    Columns named in ``keep`` stay beside them.
    """
    name = normalize_model_name(model)
    weights = F.broadcast(weight_vectors(coefficients, p, [name]))
    joined = frames.withColumn("model", F.lit(name)).join(weights, "model", "left")
    return joined.select("frame_id", *keep, weighted_sum(array_col, F.coalesce(F.col("weights"), F.array_repeat(F.lit(0.0), p)),
                                                  F.coalesce(F.col("intercept"), F.lit(0.0)), length=p).alias("score"))


def linear_probabilities(frames: DataFrame, coefficients: DataFrame, model: str, p: int = 1200,
                         array_col: str = "pixels") -> DataFrame:
    """(frame_id, prob) = sigmoid(score)."""
    return linear_scores(frames, coefficients, model, p, array_col).select(
        "frame_id", sigmoid("score").alias("prob"))
