"""What jobs write can be read back, is in order, and is not replaced unless asked."""

import glob

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from framelab.plans import linear, preparation, scoring


def lines(path):
    text = [open(f, encoding="utf-8").read().splitlines() for f in sorted(glob.glob(f"{path}/part-*"))]
    assert len({t[0] for t in text}) == 1
    return text[0][0], [line for t in text for line in t[1:]]


@pytest.mark.parametrize("job", [scoring.score_submission, scoring.write_predictions])
def test_prediction_files(spark, sf001, tmp_path, job):
    path = str(tmp_path / "out")
    result = job(spark, sf001, path=path)
    header, rows = lines(path)
    ids = [int(r.split(",")[0]) for r in rows]
    assert header == "id,estado" and ids == sorted(ids) and len(ids) == result.count() > 0
    with pytest.raises(AnalysisException):
        job(spark, sf001, path=path)
    assert job(spark, sf001, path=path, overwrite=True).count() == len(ids)


@pytest.mark.parametrize("job", [scoring.network_leaderboard, scoring.write_metrics, linear.linear_leaderboard])
def test_leaderboard_files(spark, sf001, tmp_path, job):
    path = str(tmp_path / "out")
    job(spark, sf001, path=path)
    header, rows = lines(path)
    assert header.startswith("rank,model,") and [int(r.split(",")[0]) for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(AnalysisException):
        job(spark, sf001, path=path)


def test_rejected_frames_are_kept_with_their_reason(spark, sf001, tmp_path):
    result = preparation.clean_labelled_frames(spark, sf001, out_dir=str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected_frames")
    assert rejected.where("reason IS NULL").count() == 0
    assert rejected.count() == result.where("NOT valid").count() > 0
