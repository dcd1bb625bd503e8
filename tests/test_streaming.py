"""Streams give the same results as one-off jobs.  File contents are made up for the test."""

import datetime
import os
import random
import tempfile

from framelab.sources.csv_uploads import ingest_csv_uploads
from framelab.streaming import door_state
from framelab.streaming.door_state import read_door_states, start_door_states
from framelab.streaming.uploads import start_upload_ingest


def test_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="framelab-stream-")
    landing = os.path.join(work, "landing")
    header = "X1,X2,estado,hora"
    uploads = [
        [("u1.csv", 1, header), ("u1.csv", 2, "0.1,0.2,abierta,01:02:03"), ("u1.csv", 3, "0.1,abierta,01:02:03")],
        [("u2.csv", 1, header + "\r"), ("u2.csv", 2, "0.3,NA,cerrada,2026-05-01 12:00:00\r")],
    ]
    schema = "file_name string, line_no bigint, line string"
    for i, rows in enumerate(uploads):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"batch={i}"))
    query = start_upload_ingest(spark, os.path.join(landing, "*"), os.path.join(work, "out"),
                                os.path.join(work, "ckpt"), available_now=True, max_files_per_trigger=1)
    query.awaitTermination(120)
    streamed = spark.read.parquet(os.path.join(work, "out", "uploaded_frames"))
    batch, _ = ingest_csv_uploads(spark.createDataFrame([r for u in uploads for r in u], schema))
    key = ["file_name", "line_no"]
    assert sorted(streamed.select(*key).collect()) == sorted(batch.select(*key).collect())
    quarantined = spark.read.parquet(os.path.join(work, "out", "upload_quarantine")).collect()
    assert [(r.file_name, r.line_no) for r in quarantined] == [("u1.csv", 3)]


def test_door_states_do_not_depend_on_order_or_batches(spark):
    draw = random.Random(5)
    start = datetime.datetime(2026, 3, 1)
    frames = [(i, draw.randint(1, 4), start + datetime.timedelta(hours=draw.randint(0, 9)), [draw.random(), draw.random()] + [0.0] * 1198)
              for i in range(60)]
    frames += [(90, 2, None, [0.9] * 1200), (91, 3, start + datetime.timedelta(days=9), None), (92, 7, None, [0.1] * 1200)]
    schema = "frame_id long, camera_id long, captured_at timestamp_ntz, pixels array<double>"
    coefficients = spark.createDataFrame([("linear_2", 0, -1.0), ("linear_2", 1, 4.0), ("linear_2", 2, -2.0)], "model string, pos int, coef double")
    expected = {}
    for frame, camera, at, pixels in frames:
        if at and pixels and (at, frame) > expected.get(camera, (start, -1))[:2]:
            expected[camera] = at, frame, 4 * pixels[0] - 2 * pixels[1] <= 1
    for batches in (1, 5):
        draw.shuffle(frames)
        work = tempfile.mkdtemp(prefix="framelab-doors-")
        for b in range(batches):
            spark.createDataFrame(frames[b::batches], schema).coalesce(1).write.parquet(f"{work}/in/part={b}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/*")
        query = start_door_states(stream, coefficients, f"{work}/out", f"{work}/checkpoint", available_now=True)
        query.awaitTermination(180)
        found = read_door_states(spark, f"{work}/out").collect()
        assert {r.camera_id: (r.captured_at, r.frame_id, r.is_open) for r in found} == expected


def test_files_that_wait_become_one_batch(spark, tmp_path, monkeypatch):
    frames = spark.range(6).selectExpr("id AS frame_id", "id % 2 AS camera_id", "timestamp_seconds(id) AS captured_at",
                                       "array_repeat(0.5D, 1200) AS pixels")
    frames.repartition(3, "frame_id").write.parquet(f"{tmp_path}/score_frames.parquet")
    spark.sql("SELECT 'linear_2' AS model, 1 AS pos, 2D AS coef").write.parquet(f"{tmp_path}/coefficients.parquet")
    monkeypatch.setattr(door_state, "new_folder", lambda *_: f"{tmp_path}/out")
    found = door_state.current_door_state(spark, str(tmp_path))
    assert sorted((r.camera_id, r.frame_id) for r in found.collect()) == [(0, 4), (1, 5)]
    assert [p.name for p in (tmp_path / "out/states").glob("batch=*")] == ["batch=0"]
