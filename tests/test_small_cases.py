"""Small hand-made inputs with answers worked out from the definitions."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framelab.functions.labels import encode_label, threshold_class
from framelab.functions.math import log_loss_term, sigmoid
from framelab.functions.time import daylight_bucket, seconds_of_day
from framelab.operators import evaluation, reshape, stats
from framelab.operators.numbering import hash_rank, number_rows
from framelab.operators.sampling import assign_folds, holdout_split, in_training_part


def test_label_encoding_is_exact(spark):
    df = spark.createDataFrame([("abierta",), ("cerrada",), ("Abierta",), (None,), ("abierta ",)], "estado string")
    assert [r[0] for r in df.select(encode_label("estado")).collect()] == [0, 1, 1, None, 1]


def test_daylight_edges(spark):
    hours = [0, 5, 6, 9, 10, 16, 17, 18, 19, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(daylight_bucket("h")).collect()]
    assert got == [-1, -1, 0, 0, 1, 1, 0, 0, -1, -1, None]


def test_seconds_of_day(spark):
    df = spark.createDataFrame([("2026-03-01 05:59:00",), ("2026-03-01 06:00:00",), ("2026-03-01 10:00:00",)], "t string")
    got = [r[0] for r in df.select(seconds_of_day(F.to_timestamp_ntz("t"))).collect()]
    assert got == [21540, 21600, 36000]


def test_sigmoid_threshold_and_log_loss(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (2.0,)], "x double")
    got = [round(r[0], 6) for r in df.select(sigmoid("x")).collect()]
    assert got == [0.119203, 0.5, 0.880797]
    probs = spark.createDataFrame([(0.5,), (0.50001,), (None,)], "p double")
    assert [r[0] for r in probs.select(threshold_class("p")).collect()] == [0, 1, None]
    edge = spark.createDataFrame([(1, 0.0)], "y int, p double").select(log_loss_term("y", "p", 1e-15)).first()[0]
    assert edge == pytest.approx(34.538776, abs=1e-6)


def _scored(spark):
    return spark.createDataFrame([("m", 1, 0.1, 0), ("m", 2, 0.5, 0), ("m", 3, 0.5, 1), ("m", 4, 0.8, 1)],
                                 "model string, frame_id long, prob double, label int")


def test_confusion_and_metrics(spark):
    shares = evaluation.confusion_shares(_scored(spark))
    got = {(r.predicted, r.actual): (r.n, r.share) for r in shares.collect()}
    assert got == {(0, 0): (2, 1.0), (1, 0): (0, 0.0), (0, 1): (1, 0.5), (1, 1): (1, 0.5)}
    acc = evaluation.accuracy_by_model(_scored(spark)).first()
    assert acc.accuracy == pytest.approx(0.75)
    loss = evaluation.log_loss(_scored(spark)).first()
    assert loss.log_loss == pytest.approx(0.428700, abs=1e-6)
    coefs = spark.createDataFrame([("m", 0, 5.0), ("m", 1, 1.0), ("m", 2, -2.0)], "model string, pos int, coef double")
    pen = evaluation.penalized_log_loss(_scored(spark), coefs, 0.1).first()
    assert pen.penalized_log_loss == pytest.approx(0.928700, abs=1e-6)


def test_image_coordinates_and_gray_levels(spark):
    frame = spark.createDataFrame([(1, 9, [0.0, 0.2, 0.4, 0.6, 1.0, 0.5])], "frame_id long, camera_id long, pixels array<double>")
    cams = spark.createDataFrame([(9, 2, 3)], "camera_id long, height int, width int")
    grid = sorted((r.row, r.col, r.value) for r in reshape.image_grid(frame, cams).collect())
    assert grid == [(0, 0, 0.0), (0, 1, 0.2), (0, 2, 0.4), (1, 0, 0.6), (1, 1, 1.0), (1, 2, 0.5)]
    orient = {(r.x, r.y): r.value for r in reshape.image_orient(frame, cams).collect()}
    assert orient == {(1, 2): 0.0, (2, 2): 0.2, (3, 2): 0.4, (1, 1): 0.6, (2, 1): 1.0, (3, 1): 0.5}
    unknown = reshape.image_grid(frame, cams.where("camera_id = 0")).collect()
    assert [(r.row, r.col, r.value) for r in unknown] == [(None, None, v) for v in (0.0, 0.2, 0.4, 0.6, 1.0, 0.5)]
    levels = [r.level for r in reshape.gray_levels(frame).orderBy("pos").collect()]
    assert levels == [0, 51, 102, 153, 255, 128]


def test_pivot_undoes_unpivot_and_rejects_repeats(spark):
    frames = spark.createDataFrame([(1, [1.0, None, 3.0]), (2, [4.0])], "frame_id long, pixels array<double>")
    back = {r.frame_id: r.pixels for r in reshape.pivot_pixels(reshape.unpivot_pixels(frames)).collect()}
    assert back == {1: [1.0, None, 3.0], 2: [4.0]}
    long = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0)], "frame_id long, pos int, value double")
    with pytest.raises(Exception):
        reshape.pivot_pixels(long).collect()


def test_columns_follow_their_names_in_the_order_of_the_template(spark):
    frames = spark.createDataFrame([("a", 2, [1.0, 2.0, 10.0]), ("b", 2, [5.0, None])],
                                   "file_name string, line_no int, pixels array<double>")
    names = spark.createDataFrame([("a", ["X1", "X2", "X10"]), ("b", ["X10", "X1"])], "file_name string, pixel_names array<string>")
    wide = reshape.align_columns(frames, names, ["X1", "X2", "X10"])
    assert wide.columns == ["file_name", "line_no", "X1", "X2", "X10"]
    assert sorted(map(tuple, wide.collect())) == [("a", 2, 1.0, 2.0, 10.0), ("b", 2, None, None, 5.0)]


def test_standardize_constant_feature_and_nulls(spark):
    frames = spark.createDataFrame([(1, [0.0, 0.5]), (2, [0.2, 0.5]), (3, [0.4, 0.5])], "frame_id long, pixels array<double>")
    st = stats.feature_stats(frames)
    z = {r.frame_id: r.z for r in stats.standardize(frames, st).collect()}
    assert [[round(v, 6) + 0.0 for v in z[k]] for k in (1, 2, 3)] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    holed = spark.createDataFrame([(4, [None, 0.5, 1.0])], "frame_id long, pixels array<double>")
    assert stats.standardize(holed, st).first().z == [None, 0.0, None]


@pytest.mark.parametrize("n,train", [(10, 7), (90, 62)])
def test_exact_split_sizes(spark, n, train):
    ids = spark.range(1, n + 1).withColumnRenamed("id", "frame_id")
    split = holdout_split(ids, 0.7, 584852)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": train, "validation": n - train}


def test_split_and_folds_ignore_partitioning(spark):
    ids = spark.range(1, 1001).withColumnRenamed("id", "frame_id")
    a = {r.frame_id: r.split for r in holdout_split(ids.repartition(1), 0.7, 7).collect()}
    b = {r.frame_id: r.split for r in holdout_split(ids.repartition(7), 0.7, 7).collect()}
    assert a == b
    folds = assign_folds(ids, 10, 3).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 10 and sizes[-1] - sizes[0] <= 1
    ranks = sorted(r["rank"] for r in hash_rank(ids, "frame_id", 1).collect())
    assert ranks == list(range(1, 1001))


def test_row_numbers_are_gap_free(spark):
    df = spark.createDataFrame([(k % 37, k) for k in range(500)], "a int, b int").repartition(5)
    got = number_rows(df, ["a", "b"], "rid").orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 501))
    assert [(r.a, r.b) for r in got] == sorted((k % 37, k) for k in range(500))


def test_sigmoid_is_finite_far_out(spark):
    df = spark.createDataFrame([(-800.0,), (800.0,)], "x double")
    vals = [r[0] for r in df.select(sigmoid("x")).collect()]
    assert vals[0] == pytest.approx(0.0, abs=1e-300) and vals[1] == 1.0 and not any(math.isnan(v) for v in vals)


def test_losses_keep_models_without_weights_or_usable_rows(spark):
    scored = spark.createDataFrame([("a", 1, 0.5, 1)], "model string, frame_id long, prob double, label int")
    models = spark.createDataFrame([("a",), ("b",)], "model string")
    coefs = spark.createDataFrame([("A ", 0, 3.0), ("b", 1, 2.0)], "model string, pos int, coef double")
    losses = {r.model: (r.n, r.log_loss) for r in evaluation.log_loss_by_model(scored, models=models).collect()}
    assert losses["b"] == (0, None) and losses["a"][0] == 1
    rows = {r.model: (r.penalty, r.penalized_log_loss) for r in
            evaluation.penalized_log_loss(scored, coefs, 0.1, models=models).collect()}
    assert rows["a"] == (0.0, losses["a"][1]) and rows["b"] == (pytest.approx(0.4), None)


def test_only_time_features_need_a_capture_time(spark):
    frames = spark.createDataFrame([(1, None, "2026-03-01 00:00:00", "abierta", [0.1, 0.2])],
                                   "frame_id long, captured_at string, ingested_at string, estado string, pixels array<double>")
    from framelab.operators.frames import training_frames
    assert training_frames(frames, 2).count() == 0 and training_frames(frames, 2, needs_time=False).count() == 1


def test_feature_sums_need_little_memory_for_large_batches():
    values = np.random.default_rng(5).random((40_000, 200))
    column = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), 200).cast(pa.list_(pa.float64()))
    tracemalloc.start()
    found = next(stats._position_moments([pa.record_batch([column], names=["a"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < values.nbytes
    assert np.allclose(found.column("mean"), values.mean(0)) and np.allclose(found.column("spread"), ((values - values.mean(0)) ** 2).sum(0))


@pytest.mark.parametrize("fraction", [0.0, 0.7, 1.0])
def test_training_part_is_told_apart_without_a_join(spark, fraction):
    ids = spark.range(1, 91).withColumnRenamed("id", "frame_id")
    split = {r.frame_id: r.split == "train" for r in holdout_split(ids, fraction, 5).collect()}
    marked = ids.select("frame_id", in_training_part(ids, fraction, 5).alias("train"))
    assert {r.frame_id: r.train for r in marked.collect()} == split
    assert "Join" not in marked._jdf.queryExecution().executedPlan().toString()
