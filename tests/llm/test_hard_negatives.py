import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelab.llm import hard_negatives as h


def brute_force(rows, positives=5, negatives=3):
    good = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
            if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in good:
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in good if i != a)
        for p, pos, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(a, pos, r, i, -p, -s) for r, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 90)])
def test_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(h, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(h, "ROW_BLOCK", blocks[1])
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12)) * 0.5
    rows = [(i, int(draw.integers(0, 6)), None) for i in range(700)]
    rows = [(i, l, (centres[(l + (i % 3 == 0)) % 6] + draw.normal(size=12) * 0.2).tolist()) for i, l, _ in rows]
    rows[100:160] = [(i, l, rows[7][2]) for i, l, _ in rows[100:160]]       # ties
    rows[200] = (200, None, rows[1][2])
    rows[250] = (250, 1, None)
    rows[300] = (300, 1, [float("nan")] + [0.1] * 11)
    rows[301] = (301, 1, [None] + [0.1] * 11)
    rows[350] = (350, 2, [0.0] * 12)
    rows[400] = (400, 3, [-x for x in rows[400][2]])
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = h.hard_negatives(table.repartition(5), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_an_empty_table_has_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert h.hard_negatives(table, F.col("vec_id") % 50 == 0).count() == 0


def test_blocks_are_never_broadcast(spark, capsys):
    rows = spark.range(60).selectExpr("id", "id % 3 AS label", "array(1D, id + 0D) AS vector")
    h._best(rows.where("id < 5"), rows, True, 2, lambda _: [(-math.inf, math.inf)]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
