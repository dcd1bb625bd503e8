"""Model fitting: exact gradients, partition independence and training progress."""

import numpy as np
import pyarrow as pa
import pytest
from framelab.operators import passes


def _synthetic(n=120, p=6, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) + 0.3
    w = rng.normal(size=p)
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ w)))).astype(float)
    return x, y


def _frame(spark, x, y, extra):
    rows = [(list(map(float, xi)), float(yi), int(e)) for xi, yi, e in zip(x, y, extra)]
    return spark.createDataFrame(rows, "features array<double>, label double, role int")


def test_tree_depth_bounds_what_reaches_the_driver():
    assert passes.tree_depth(8, 1 << 20) == 1
    assert passes.tree_depth(500, 1 << 20) == 2
    # 64 partial sums of 38 MB would pass Spark's default 1 GB result limit.
    assert passes.tree_depth(64, 38 << 20) == 3
    assert passes.tree_depth(8, 38 << 20) == 2
