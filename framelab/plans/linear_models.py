"""Jobs that fit lasso and ridge logistic regressions on the labelled frames.

Single fits, cross-validated penalty paths and the sweep of presets use the path solver, which fits
every fold and penalty in the same distributed passes and proves how near each fit is to its optimum.
Folds are seeded and exact (sizes differ by at most 1).  Frames without a capture time take part in
the fits on pixels alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelab.functions.arrays import weighted_sum
from framelab.operators import crossval, linear, logistic_path
from framelab.operators import frames as fr
from framelab.operators import stats
from framelab.operators.passes import RowBlocks, batch_matrix, batch_vector, block_partitions, sum_over_rows
from framelab.operators.sampling import FOLD_COUNT, FOLD_SEED, HOLDOUT_FRACTION, HOLDOUT_SEED, assign_folds, holdout_split
from framelab.plans.networks import FEATURE_WIDTH
from framelab.session import stored
from framelab.sources import sinks
from framelab.sources.tables import Tables

DEFAULT_LAMBDA = 0.1
PATH_STEPS = 50


def _usable(spark: SparkSession, tables_dir: str, needs_time: bool = True) -> DataFrame:
    return fr.with_time_features(fr.training_frames(Tables(spark, tables_dir).frames, needs_time=needs_time))


def _frozen(spark: SparkSession, st: DataFrame) -> DataFrame:
    """Per-position statistics (bounded by the feature count) pinned as a small table."""
    return spark.createDataFrame(st.collect(), st.schema)


def linear_inputs(spark: SparkSession, tables_dir: str, feature_set: str = "pixels",
                  scaled: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """(frame_id, label, features) of training-ready frames; z-scored by their own statistics if asked."""
    usable = _usable(spark, tables_dir, needs_time=bool(fr.FEATURE_SETS[feature_set]))
    rows = usable.select("frame_id", "label", fr.feature_array(feature_set).alias("features"))
    if not scaled:
        return rows, None
    st = _frozen(spark, stats.feature_stats(rows.select("frame_id", F.col("features").alias("pixels"))))
    return stats.standardize(rows, st, "features", "features", width=FEATURE_WIDTH[feature_set]), st


def _coef_rows(spark: SparkSession, coef: np.ndarray, nonzero_only: bool) -> DataFrame:
    rows = [(i + 1, float(c)) for i, c in enumerate(coef) if (c != 0.0 or not nonzero_only)]
    return spark.createDataFrame(rows, "pos int, coef double")


def fit_weights(data: DataFrame, penalty: str, lam: float) -> np.ndarray:
    """Weights of one lasso or ridge fit without intercept on all rows of (label, features)."""
    labelled = data.select("features", F.col("label").cast("double").alias("label"), F.lit(1).alias("fold")).persist()
    try:
        size = labelled.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
        if not size[0]:
            raise ValueError("no labelled frames to fit")
        problem = logistic_path.PathProblem("features", size[1], np.zeros(1, int), np.array([lam]),
                                            np.array([linear.ALPHA[penalty]]))
        parts = block_partitions(size[0], size[1], data.sparkSession.sparkContext.defaultParallelism)
        return logistic_path.fit_paths(labelled.repartition(parts), [problem], 1).weights[0][:, 0]
    finally:
        labelled.unpersist()


def fit_lasso(spark: SparkSession, tables_dir: str, lam: float = DEFAULT_LAMBDA, feature_set: str = "pixels",
              scaled: bool = False) -> DataFrame:
    """Non-zero weights (pos, coef) of an L1-penalized logistic regression without intercept."""
    data, _ = linear_inputs(spark, tables_dir, feature_set, scaled)
    return _coef_rows(spark, fit_weights(data, "lasso", lam), nonzero_only=True)


def fit_ridge(spark: SparkSession, tables_dir: str, lam: float = DEFAULT_LAMBDA, feature_set: str = "pixels",
              scaled: bool = False) -> DataFrame:
    """All weights (pos, coef) of an L2-penalized logistic regression without intercept."""
    data, _ = linear_inputs(spark, tables_dir, feature_set, scaled)
    return _coef_rows(spark, fit_weights(data, "ridge", lam), nonzero_only=False)


def fit_logistic(spark: SparkSession, tables_dir: str, max_iter: int = 100) -> DataFrame:
    """Unpenalized logistic regression with intercept on all pixels (pos 0 is the intercept).

    Frames are often linearly separable, where no finite optimum exists, so the fit
    stops after ``max_iter`` iterations.
    """
    data, _ = linear_inputs(spark, tables_dir, "pixels", False)
    model = linear.fit_unpenalized(data, max_iter=max_iter)
    coef = [(0, float(model.intercept))] + [(i + 1, float(c)) for i, c in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(coef, "pos int, coef double")


@dataclass(frozen=True)
class LinearPreset:
    """One linear model: penalty, feature set, scaling and how lambda is chosen."""
    name: str
    penalty: str
    feature_set: str
    scaled: bool
    mode: str                 # 'fixed', 'path' (automatic, data-derived) or 'grid' (fifteen values)
    lam: float = DEFAULT_LAMBDA
    export_rule: str = field(default="1se", compare=False)


# The sixteen presets of the linear study: (number, penalty, features, z-scored, lambda choice, export rule).
LINEAR_PRESETS = tuple(LinearPreset(f"linear_{n}", pen, fs, z, mode, DEFAULT_LAMBDA, rule) for n, pen, fs, z, mode, rule in (
    (2, "lasso", "pixels", False, "fixed", "1se"),
    (3, "lasso", "pixels_hm", False, "fixed", "1se"),
    (4, "lasso", "pixels", True, "fixed", "1se"),
    (5, "lasso", "pixels_hm", True, "fixed", "1se"),
    (6, "ridge", "pixels", False, "fixed", "1se"),
    (7, "ridge", "pixels_hm", False, "fixed", "1se"),
    (8, "ridge", "pixels", True, "fixed", "1se"),
    (9, "ridge", "pixels_hm", True, "fixed", "1se"),
    (10, "lasso", "pixels", False, "path", "min"),
    (11, "lasso", "pixels_hm", False, "grid", "1se"),
    (12, "lasso", "pixels", True, "path", "1se"),
    (13, "lasso", "pixels_hm", True, "path", "1se"),
    (14, "ridge", "pixels", False, "path", "1se"),
    (15, "ridge", "pixels_hm", False, "path", "1se"),
    (16, "ridge", "pixels", True, "path", "1se"),
    (17, "ridge", "pixels_hm", True, "path", "1se"),
))


def _input_name(feature_set: str, scaled: bool) -> str:
    return f"{'z' if scaled else 'raw'}_{feature_set}"


def _fold_col(feature_set: str) -> str:
    """Sets with time features leave out frames without a capture time, so they have folds of their own."""
    return "fold_timed" if fr.FEATURE_SETS[feature_set] else "fold_all"


def _lambda_max(data: RowBlocks, cols: list[tuple[str, str, int]]) -> dict[str, tuple[float, int]]:
    """Per input column, max_j |sum_i x_ij (y_i - 1/2)| / (n s_j) and its number of rows n, from one pass."""
    def fn(_w, batch):
        y, out = batch_vector(batch, "label"), []
        for col, fold_col, width in cols:
            kept = batch_vector(batch, fold_col) > 0
            x = batch_matrix(batch, col, width)[kept]
            out += [np.array([float(len(x))]), x.T @ (y[kept] - 0.5), x.sum(0), (x * x).sum(0)]
        return np.concatenate(out)

    columns = sorted({c for c, _, _ in cols} | {f for _, f, _ in cols}) + ["label"]
    sums = sum_over_rows(data, columns, np.zeros(1), fn, sum(1 + 3 * w for _, _, w in cols))
    pos, result = 0, {}
    for col, _, width in cols:
        n, (g, sx, sxx) = max(sums[pos], 1.0), sums[pos + 1:pos + 1 + 3 * width].reshape(3, width)
        sd = np.sqrt(np.maximum(sxx / n - (sx / n) ** 2, 0.0))
        ok = sd > 1e-7 * np.maximum(np.abs(sx / n), 1e-5)
        result[col] = float(np.max(np.abs(g[ok]) / (n * sd[ok]))) if ok.any() else 1.0, int(sums[pos])
        pos += 1 + 3 * width
    return result


@dataclass
class SweepResult:
    presets: list[LinearPreset]
    lambdas: dict[str, list[float]]
    weights: dict[str, np.ndarray]          # (width, folds+1 x steps), fold-major
    deviance_rows: list[tuple]
    train_rows: dict[str, float]
    inputs: dict[str, tuple[str, bool]]
    stats: dict[str, DataFrame]


def _fit_presets(rows: DataFrame, fold_col: str, presets: list[LinearPreset], n_rows: int, k: int, steps: int) -> dict[str, tuple]:
    """name -> (problem, penalties, rows, weights, deviances, held-out rows) of presets that share their folds.

    ``n_rows`` bounds the number of rows.
    """
    inputs = {_input_name(p.feature_set, p.scaled): FEATURE_WIDTH[p.feature_set] for p in presets}
    parts = block_partitions(n_rows, sum(inputs.values()), rows.sparkSession.sparkContext.defaultParallelism)
    taking_part = rows.where(F.col(fold_col) > 0).select("frame_id", F.col("label").cast("double").alias("label"), fold_col, *inputs)
    data = RowBlocks(logistic_path.dealt_by_fold(taking_part, fold_col, k, parts), ["label", fold_col, *inputs])
    try:
        sizes = _lambda_max(data, [(col, fold_col, width) for col, width in inputs.items()])
        problems, lambdas = [], []
        for p in presets:
            col = _input_name(p.feature_set, p.scaled)
            alpha, (lmax, n) = linear.ALPHA[p.penalty], sizes[col]
            if p.mode == "fixed":
                lams, fold_ids = [p.lam], [0]
            else:
                lams = (linear.fixed_grid() if p.mode == "grid" else
                        linear.auto_path(lmax / max(alpha, 0.001), n, inputs[col], steps))
                fold_ids = list(range(0, k + 1))
            lambdas.append(lams)
            grid_l = np.tile(np.array(lams), len(fold_ids))
            problems.append(logistic_path.PathProblem(col, inputs[col], np.repeat(np.array(fold_ids), len(lams)), grid_l,
                                                      np.full(len(grid_l), alpha), fold_col))
        res = logistic_path.fit_paths(data, problems, k, apart=fold_col)
    finally:
        data.release()
    counts = [sizes[pr.input_col][1] for pr in problems]
    return dict(zip([p.name for p in presets], zip(problems, lambdas, counts, res.weights, res.deviance, res.held_rows)))


def run_presets(spark: SparkSession, tables_dir: str, presets: tuple[LinearPreset, ...],
                k: int = FOLD_COUNT, fold_seed: int = FOLD_SEED, steps: int = PATH_STEPS,
                usable: DataFrame | None = None, stats_rows: DataFrame | None = None) -> SweepResult:
    """Fit every preset - fixed penalties on all rows, paths on k folds plus all rows - in shared passes."""
    base = (usable if usable is not None else _usable(spark, tables_dir, needs_time=False)).persist()
    inputs = {_input_name(p.feature_set, p.scaled): (p.feature_set, p.scaled) for p in presets}
    stat_source = stats_rows if stats_rows is not None else base
    timed = F.col("captured_at").isNotNull()
    rows = base
    for name in sorted({_fold_col(fs) for fs, _ in inputs.values()}):
        taking_part = base.where(timed) if name == "fold_timed" else base
        folds = assign_folds(taking_part.select("frame_id"), k, fold_seed).withColumnRenamed("fold", name)
        rows = rows.join(folds, "frame_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    stat_tables = {}
    for name, (fs, scaled) in inputs.items():
        width = FEATURE_WIDTH[fs]
        rows = rows.withColumn(name, fr.feature_array(fs))
        if scaled:
            source = stat_source.where(timed) if fr.FEATURE_SETS[fs] else stat_source
            stat_tables[name] = _frozen(spark, stats.feature_stats(source.select("frame_id", fr.feature_array(fs).alias("pixels"))))
            rows = stats.standardize(rows, stat_tables[name], name, name, width=width)
    fitted, n_rows = {}, base.count()
    try:
        for fold_col in sorted({_fold_col(fs) for fs, _ in inputs.values()}):
            fitted.update(_fit_presets(rows, fold_col, [p for p in presets if _fold_col(p.feature_set) == fold_col],
                                       n_rows, k, steps))
    finally:
        base.unpersist()
    dev_rows, weights, train_rows, lambdas = [], {}, {}, {}
    for p in presets:
        pr, lams, n, w, dev, held = fitted[p.name]
        weights[p.name], lambdas[p.name], train_rows[p.name] = w, lams, float(n)
        for m in range(pr.n_fits):
            fold, step = int(pr.folds[m]), m % len(lams) + 1
            if fold > 0:
                dev_rows.append((p.name, step, float(lams[step - 1]), fold, int(held[m]),
                                 None if math.isnan(dev[m]) else float(dev[m])))
    return SweepResult(list(presets), lambdas, weights, dev_rows, train_rows, inputs, stat_tables)


def deviance_frame(spark: SparkSession, result: SweepResult) -> DataFrame:
    """(model, step, lambda, fold, n_rows, deviance) of every cross-validated preset."""
    return spark.createDataFrame(result.deviance_rows, "model string, step int, lambda double, fold int, "
                                                       "n_rows bigint, deviance double")


def _all_rows_weights(result: SweepResult, name: str, step: int) -> np.ndarray:
    return result.weights[name][:, step - 1]


def path_table(spark: SparkSession, result: SweepResult) -> DataFrame:
    """CV curve per model and step with the all-rows fit's non-zero count and the chosen steps marked."""
    curve = crossval.cv_curve(deviance_frame(spark, result))
    chosen = crossval.select_lambda(curve)
    nz = [(name, s + 1, int(np.count_nonzero(result.weights[name][:, s]))) for name in result.lambdas
          for s in range(len(result.lambdas[name])) if len(result.lambdas[name]) > 1]
    nonzero = spark.createDataFrame(nz, "model string, step int, nonzero int")
    return (curve.join(nonzero, ["model", "step"], "left").join(chosen, "model", "left")
            .select("model", "step", "lambda", "n_folds", "cvm", "cvsd", "cvup", "cvlo", "nonzero",
                    (F.col("lambda") == F.col("lambda_min")).alias("is_min"),
                    (F.col("lambda") == F.col("lambda_1se")).alias("is_1se")))


def chosen_steps(spark: SparkSession, result: SweepResult) -> dict[str, dict[str, int]]:
    """model -> {'min': step, '1se': step} from the cross-validation curve (a table per model, small)."""
    if not result.deviance_rows:
        return {}
    sel = crossval.select_lambda(crossval.cv_curve(deviance_frame(spark, result))).collect()
    out = {}
    for r in sel:
        lams = result.lambdas[r["model"]]
        out[r["model"]] = {"min": lams.index(r["lambda_min"]) + 1, "1se": lams.index(r["lambda_1se"]) + 1}
    return out


def _score_rows(spark: SparkSession, tables_dir: str, result: SweepResult) -> DataFrame:
    sf = fr.with_time_features(Tables(spark, tables_dir).score_frames)
    for name, (fs, scaled) in result.inputs.items():
        sf = sf.withColumn(name, fr.feature_array(fs))
        if scaled:
            sf = stats.standardize(sf, result.stats[name], name, name, width=FEATURE_WIDTH[fs])
    return sf


def preset_probabilities(spark: SparkSession, frames: DataFrame, result: SweepResult, preset: LinearPreset,
                         step: int) -> DataFrame:
    """(frame_id, prob) under one preset's all-rows weights at a path step; null for incomplete inputs."""
    col = _input_name(preset.feature_set, preset.scaled)
    w = _all_rows_weights(result, preset.name, step)
    width = FEATURE_WIDTH[preset.feature_set]
    ok = F.size(col) == width
    return linear.score_with_weights(frames.withColumn(col, F.when(ok, F.col(col))), w, col)


def _cv_job(spark, tables_dir, preset: LinearPreset, k: int, steps: int) -> tuple[SweepResult, DataFrame]:
    result = run_presets(spark, tables_dir, (preset,), k=k, steps=steps)
    return result, path_table(spark, result)


def cv_fixed_grid(spark: SparkSession, tables_dir: str, penalty: str = "lasso", feature_set: str = "pixels_hm",
                  scaled: bool = False, k: int = FOLD_COUNT) -> DataFrame:
    """Ten-fold CV of a lasso over the fifteen-value grid exp(2) .. exp(-12), with all-rows fits."""
    preset = LinearPreset("linear_11", penalty, feature_set, scaled, "grid")
    return _cv_job(spark, tables_dir, preset, k, PATH_STEPS)[1]


def cv_auto_path(spark: SparkSession, tables_dir: str, penalty: str = "lasso", feature_set: str = "pixels",
                 scaled: bool = False, k: int = FOLD_COUNT, steps: int = PATH_STEPS) -> DataFrame:
    """Ten-fold CV over a data-derived path of ``steps`` penalties, plus all-rows fits along it."""
    preset = LinearPreset("linear_10", penalty, feature_set, scaled, "path")
    return _cv_job(spark, tables_dir, preset, k, steps)[1]


def predict_at_lambda(spark: SparkSession, tables_dir: str, rule: str = "1se", penalty: str = "lasso",
                      feature_set: str = "pixels", scaled: bool = False, k: int = FOLD_COUNT) -> DataFrame:
    """(frame_id, lambda, prob) for every frame to score from the all-rows fit at the chosen penalty."""
    preset = LinearPreset("linear_10", penalty, feature_set, scaled, "path", export_rule="min")
    result = run_presets(spark, tables_dir, (preset,), k=k)
    step = chosen_steps(spark, result)[preset.name][rule]
    probs = preset_probabilities(spark, _score_rows(spark, tables_dir, result), result, preset, step)
    return probs.select("frame_id", F.lit(result.lambdas[preset.name][step - 1]).alias("lambda"), "prob")


def _train_losses(spark, result: SweepResult, usable: DataFrame, steps: dict) -> DataFrame:
    """(model, lambda, train_log_loss, nonzero) of each preset's all-rows fit at its reporting penalty.

    One scan: every preset's weight vector travels in a single broadcast row (presets x
    features doubles), each row gets one probability column per preset, one aggregation
    takes all the means, and ``stack`` turns them into one row per preset.
    """
    from framelab.functions.math import log_loss_term, sigmoid
    rows = usable
    for name, (fs, scaled) in result.inputs.items():
        rows = rows.withColumn(name, fr.feature_array(fs))
        if scaled:
            rows = stats.standardize(rows, result.stats[name], name, name, width=FEATURE_WIDTH[fs])
    chosen = {p.name: steps.get(p.name, {}).get("1se", 1) for p in result.presets}
    weights = {p.name: [float(v) for v in result.weights[p.name][:, chosen[p.name] - 1]] for p in result.presets}
    names = [p.name for p in result.presets]
    schema = "_k int, " + ", ".join(f"`w_{n}` array<double>" for n in names)
    wrow = spark.createDataFrame([tuple([1] + [weights[n] for n in names])], schema)
    joined = rows.withColumn("_k", F.lit(1)).join(F.broadcast(wrow), "_k")
    losses = [F.avg(log_loss_term("label", sigmoid(weighted_sum(_input_name(p.feature_set, p.scaled), f"w_{p.name}")),
                                  1e-15)).alias(f"l_{p.name}") for p in result.presets]
    wide = joined.agg(*losses)
    pairs = ", ".join(f"'{n}', `l_{n}`" for n in names)
    long = wide.select(F.expr(f"stack({len(names)}, {pairs}) AS (model, train_log_loss)"))
    info = spark.createDataFrame(
        [(n, float(result.lambdas[n][chosen[n] - 1]), int(np.count_nonzero(weights[n]))) for n in names],
        "model string, lambda double, nonzero int")
    return info.join(long, "model").select("model", "lambda", "train_log_loss", "nonzero")


def linear_sweep(spark: SparkSession, tables_dir: str, k: int = FOLD_COUNT, steps: int = PATH_STEPS,
                 out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """All sixteen presets: penalty, training log loss, CV deviance and log loss, non-zero weights.

    With ``out_dir`` each preset's probabilities for the frames to score are written
    as an ``id,estado`` CSV folder, at the penalty its export rule picks.
    """
    usable = _usable(spark, tables_dir, needs_time=False)
    result = run_presets(spark, tables_dir, LINEAR_PRESETS, k=k, steps=steps)
    chosen = chosen_steps(spark, result)
    losses = _train_losses(spark, result, usable, chosen)
    cv = crossval.cv_deviance(crossval.cv_curve(deviance_frame(spark, result)), "1se").select(
        "model", "cv_deviance", "cv_log_loss")
    table = losses.join(cv, "model", "left")
    if out_dir is not None:
        scoring_rows = _score_rows(spark, tables_dir, result)
        for p in result.presets:
            step = chosen.get(p.name, {}).get(p.export_rule, 1)
            probs = preset_probabilities(spark, scoring_rows, result, p, step)
            sinks.write_predictions(probs.select(F.col("frame_id").alias("id"),
                                                 F.coalesce("prob", F.lit(0.5)).alias("estado")),
                                    f"{out_dir}/{p.name}", overwrite=overwrite)
    return table


def refit_all_rows(spark: SparkSession, tables_dir: str, k: int = FOLD_COUNT,
                   fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                   out_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Lasso with the daylight feature, cross-validated over the fifteen-value grid on training plus
    validation rows, scaled with training-only statistics, exported at lambda_min for the frames to score.

    The frames to score are scaled with the same training statistics as the fit.
    """
    usable = _usable(spark, tables_dir)
    split = holdout_split(usable.select("frame_id"), fraction, seed)
    train_only = usable.join(split.where(F.col("split") == "train"), "frame_id", "left_semi")
    preset = LinearPreset("linear_25", "lasso", "pixels_daylight", True, "grid", export_rule="min")
    result = run_presets(spark, tables_dir, (preset,), k=k, usable=usable, stats_rows=train_only)
    step = chosen_steps(spark, result)[preset.name]["min"]
    probs = preset_probabilities(spark, _score_rows(spark, tables_dir, result), result, preset, step)
    sub = probs.select(F.col("frame_id").alias("id"), F.coalesce("prob", F.lit(0.5)).alias("estado"))
    if out_path is not None:
        sinks.write_predictions(sub, out_path, overwrite=overwrite)
    return sub


def linear_model_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """The linear study end to end: all presets, CV, training losses, a ranked leaderboard and,
    with ``out_dir``, one prediction file per preset plus the leaderboard CSV."""
    preds = f"{out_dir}/predictions" if out_dir else None
    table = linear_sweep(spark, tables_dir, out_dir=preds, overwrite=overwrite)
    board = table.select(F.row_number().over(Window.orderBy(F.col("train_log_loss").asc_nulls_last(), "model"))
                         .cast("int").alias("rank"), *table.columns)
    if out_dir is not None:
        sinks.write_metrics(board, f"{out_dir}/leaderboard", overwrite=overwrite)
    return board


def unseen_camera_study(spark: SparkSession, tables_dir: str, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """How well a ridge fit works on a camera it never saw: one fit per camera on all other cameras' frames.

    All fits share each pass over the rows.  ``log_loss`` and ``accuracy`` are those of the camera's own frames;
    both are null if there is no other camera.
    """
    # The tables joined to the frames have one row per camera, so they are sent to all tasks and the frames stay in place.
    rows = stored(fr.training_frames(Tables(spark, tables_dir).frames, needs_time=False).select("camera_id", "label", "pixels"), "frames")
    cameras = [r[0] for r in rows.select("camera_id").distinct().orderBy("camera_id").collect()]
    numbers = spark.createDataFrame([(c, i) for i, c in enumerate(cameras, 1)], "camera_id long, fold int")
    weights = []
    if len(cameras) > 1:
        folds = np.arange(1, len(cameras) + 1)
        problem = logistic_path.PathProblem("pixels", FEATURE_WIDTH["pixels"], folds, np.full(len(folds), lam), np.zeros(len(folds)))
        data = rows.join(F.broadcast(numbers), "camera_id").select("pixels", F.col("label").cast("double").alias("label"), "fold")
        parts = block_partitions(rows.count(), FEATURE_WIDTH["pixels"], spark.sparkContext.defaultParallelism)
        fitted = logistic_path.fit_paths(data.repartition(parts), [problem], len(cameras)).weights[0]
        weights = [(c, fitted[:, i].tolist()) for i, c in enumerate(cameras)]
    fits = spark.createDataFrame(weights, "camera_id long, weights array<double>")
    score = weighted_sum("pixels", "weights")
    wrong_way = F.when(F.col("label") == 1, -F.col("score")).otherwise(F.col("score"))
    # ln(1 + e^x), for large x too.
    loss = F.greatest(wrong_way, F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    return stored_rows(rows.join(F.broadcast(fits), "camera_id", "left").withColumn("score", score).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n_open"), F.avg(loss).alias("log_loss"),
        F.avg(((F.col("score") > 0).cast("int") == F.col("label")).cast("double")).alias("accuracy")))


def stored_rows(summary: DataFrame) -> DataFrame:
    """A small result (a row per camera or model) computed now."""
    return summary.sparkSession.createDataFrame(summary.collect(), summary.schema)
