"""Penalized logistic regressions: every fit is checked by optimality conditions computed apart from the solver."""

import numpy as np
import pyarrow as pa
import pytest
from framelab.plans import linear_models


def objective(x, y, b, lam, alpha):
    z, s = x @ b, x.std(0)
    return np.mean(np.logaddexp(0, z) - y * z) + lam * (alpha * np.abs(s * b).sum() + (1 - alpha) / 2 * ((s * b) ** 2).sum())


def lower_bound(x, y, b, lam, alpha):
    """A value of the dual problem, evaluated exactly: no weights at all can have a smaller objective."""
    u = np.abs(1 / (1 + np.exp(-(x @ b))) - y)
    s = x.std(0)
    grad = (x / np.where(s > 1e-9, s, np.inf)).T @ (u * (1 - 2 * y)) / len(y)
    t = min(1.0, lam / np.abs(grad).max()) if alpha else 1.0
    v = np.clip(t * u, 1e-300, 1 - 1e-16)
    return np.mean(-v * np.log(v) - (1 - v) * np.log1p(-v)) - (0 if alpha else (grad @ grad) / (2 * lam))


def rows(n=150, p=6, seed=4):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, p)) + 0.3
    x[:, -1] = 0.7                                   # a feature that never varies
    y = (draw.random(n) < 1 / (1 + np.exp(-x @ draw.normal(size=p)))).astype(float)
    return x, y, np.arange(n) % 4                    # fold 0 takes no part


def frame(spark, x, y, fold):
    return spark.createDataFrame([(a.tolist(), float(b), int(f)) for a, b, f in zip(x, y, fold)],
                                 "features array<double>, label double, fold int").repartition(3)


@pytest.fixture(scope="module")
def raw_pixels(spark, sf001):
    data = linear_models.linear_inputs(spark, sf001, "pixels")[0].persist()
    found = data.toPandas()
    return data, np.stack(found["features"].to_numpy()), found["label"].to_numpy(float)


@pytest.mark.parametrize("job,alpha", [(linear_models.fit_lasso, 1.0), (linear_models.fit_ridge, 0.0)])
def test_single_fits_reach_the_optimum(spark, sf001, raw_pixels, job, alpha):
    _, x, y = raw_pixels
    b = np.zeros(1200)
    for r in job(spark, sf001).collect():
        b[r["pos"] - 1] = r["coef"]
    value = objective(x, y, b, 0.1, alpha)
    assert value - lower_bound(x, y, b, 0.1, alpha) <= 2e-6 * value


def test_a_camera_left_out_agrees_with_a_separate_fit(spark, sf001):
    study = {r.camera_id: r for r in linear_models.unseen_camera_study(spark, sf001).collect()}
    frames = linear_models.fr.training_frames(linear_models.Tables(spark, sf001).frames, needs_time=False).toPandas()
    assert sum(r.n for r in study.values()) == len(frames)
    for camera in (1007, min(study)):
        own = frames["camera_id"] == camera
        others = spark.createDataFrame(frames[~own][["label", "pixels"]].rename(columns={"pixels": "features"}))
        z = np.stack(frames["pixels"][own]) @ linear_models.fit_weights(others, "ridge", 0.1)
        y = frames["label"][own].to_numpy()
        assert study[camera].log_loss == pytest.approx(np.mean(np.logaddexp(0, z) - y * z), rel=1e-2)
        assert study[camera].accuracy == pytest.approx(np.mean((z > 0) == y))
        assert study[camera].n_open == (y == 0).sum()
