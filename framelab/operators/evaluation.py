"""Evaluation of saved model scores against the cleaned labels.

Saved scores may hold repeats and rescoring runs: per model and frame the row with the
latest ``scored_at`` counts, the largest probability among ties (nulls last).  Labels
come from the current version of each frame.  All per-model metrics are single
``groupBy('model')`` aggregations with map-side partial aggregation; the confusion
table is four conditional counts per model unfolded with ``stack``, so it needs no
join against a grid of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelab.functions.labels import model_key, normalize_model_name
from framelab.functions.math import log_loss_term
from framelab.operators.frames import frame_labels

DEFAULT_EPS = 1e-15
NETWORK_EPS = 1e-7


def latest_scores(model_scores: DataFrame, split: str | None = None,
                  models: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """(model, frame_id, prob): the latest score of each normalized model per frame."""
    rows = model_scores.withColumn("model", model_key("model"))
    if split is not None:
        rows = rows.where(F.col("split") == F.lit(split))
    if models is not None:
        rows = rows.where(F.col("model").isin(*[normalize_model_name(m) for m in models]))
    if prefix is not None:
        rows = rows.where(F.col("model").startswith(prefix))
    order = Window.partitionBy("model", "frame_id").orderBy(
        F.col("scored_at").desc(), F.col("prob").desc_nulls_last())
    return (rows.select("model", "frame_id", "scored_at", "prob")
            .withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("model", "frame_id", "prob"))


def scored_labels(model_scores: DataFrame, frames: DataFrame, split: str,
                  models: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """(model, frame_id, prob, label) for latest scores with a non-null probability and label."""
    scores = latest_scores(model_scores, split, models, prefix).where(F.col("prob").isNotNull())
    labels = frame_labels(frames).where(F.col("label").isNotNull()).select("frame_id", "label")
    return scores.join(labels, "frame_id")


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(model, predicted, actual, n) with all four cells per model, zero cells included."""
    pred = (F.col("prob") > F.lit(threshold)).cast("int")
    act = F.col("label")
    cells = {f"n{p}{a}": F.count(F.when((pred == p) & (act == a), 1)) for p in (0, 1) for a in (0, 1)}
    wide = scored.groupBy("model").agg(*[v.alias(k) for k, v in cells.items()])
    return wide.select("model", F.expr(
        "stack(4, 0, 0, n00, 1, 0, n10, 0, 1, n01, 1, 1, n11) AS (predicted, actual, n)")
    ).select("model", F.col("predicted").cast("int"), F.col("actual").cast("int"), F.col("n").cast("bigint"))


def confusion_shares(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion cells plus share = n / total of the same model and actual class (null when 0)."""
    counts = confusion_counts(scored, threshold)
    per_actual = Window.partitionBy("model", "actual")
    return counts.withColumn("share", F.try_divide(F.col("n").cast("double"),
                                                   F.sum("n").over(per_actual).cast("double")))


def log_loss(scored: DataFrame, eps: float = DEFAULT_EPS) -> DataFrame:
    """One row (n, log_loss) over all given rows; log_loss is null when n = 0."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(log_loss_term("label", "prob", eps)).alias("log_loss"))


def log_loss_by_model(scored: DataFrame, eps: float = DEFAULT_EPS, models: DataFrame | None = None) -> DataFrame:
    """(model, n, log_loss) per model; with ``models``, also for those without a row, with n = 0."""
    losses = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg(log_loss_term("label", "prob", eps)).alias("log_loss"))
    if models is None:
        return losses
    return models.join(losses, "model", "left").select("model", F.coalesce("n", F.lit(0)).alias("n"), "log_loss")


def model_names(table: DataFrame) -> DataFrame:
    """Distinct model names of a table, trimmed and case-folded."""
    return table.select(model_key("model").alias("model")).distinct()


def accuracy_by_model(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(model, n, accuracy): share of rows whose strict-threshold class equals the label."""
    correct = ((F.col("prob") > F.lit(threshold)).cast("int") == F.col("label")).cast("double")
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"))


def leaderboard(scored: DataFrame, eps: float = NETWORK_EPS, threshold: float = 0.5) -> DataFrame:
    """(rank, model, n, bce, accuracy) ordered by bce, then accuracy (lower first on ties), then name.

    The ranking window runs over one row per model, so its single partition stays small.
    """
    correct = ((F.col("prob") > F.lit(threshold)).cast("int") == F.col("label")).cast("double")
    per_model = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log_loss_term("label", "prob", eps)).alias("bce"),
        F.avg(correct).alias("accuracy"))
    order = Window.orderBy(F.col("bce").asc_nulls_last(), F.col("accuracy").asc_nulls_last(), "model")
    return per_model.select(F.row_number().over(order).cast("int").alias("rank"),
                            "model", "n", "bce", "accuracy")


def penalized_log_loss(scored_train: DataFrame, coefficients: DataFrame, lam: float = 0.1,
                       eps: float = DEFAULT_EPS, models: DataFrame | None = None) -> DataFrame:
    """Training log loss plus lam * sum of squared weights (intercept excluded, no factor 1/2).

    An intercept alone has penalty 0.  With ``models``, those of them that have weights but no usable
    training score appear too, with a null loss.
    """
    square = F.when(F.col("pos") >= 1, F.col("coef") * F.col("coef")).otherwise(0.0)
    penalty = (coefficients.groupBy(model_key("model").alias("model"))
               .agg((F.lit(float(lam)) * F.sum(square)).alias("penalty")))
    return (log_loss_by_model(scored_train, eps, models).join(penalty, "model")
            .select("model", "log_loss", "penalty",
                    (F.col("log_loss") + F.col("penalty")).alias("penalized_log_loss")))


def bind_predictions(model_scores: DataFrame, models: list[str], split: str = "train") -> DataFrame:
    """One column of probabilities per model, for frames that every listed model scored."""
    names = [normalize_model_name(m) for m in models]
    latest = latest_scores(model_scores, split, names)
    aggs = []
    for name in names:
        aggs.append(F.max(F.when(F.col("model") == name, F.col("prob"))).alias(name))
        aggs.append(F.max((F.col("model") == name).cast("int")).alias(f"_has_{name}"))
    wide = latest.groupBy("frame_id").agg(*aggs)
    every = None
    for name in names:
        cond = F.col(f"_has_{name}") == 1
        every = cond if every is None else every & cond
    return wide.where(every).select("frame_id", *names)
