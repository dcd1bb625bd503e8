"""The present state of every door, kept up to date while frames stream in.

Spark's state store holds one row per camera: the probability of the frame captured last.  A late frame is
compared with it like any other, so the result depends neither on the order of arrival nor on the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelab.functions.math import sigmoid
from framelab.operators.coefficients import linear_scores
from framelab.plans.linear import SCORE_LINEAR_SQL
from framelab.session import new_folder
from framelab.sources.tables import Tables


def latest_states(frames: DataFrame, coefficients: DataFrame, model: str = "linear_2") -> DataFrame:
    """(camera_id, frame_id, captured_at, prob, is_open) of each camera's last frame; ``frames`` may be a stream.

    Frames without a capture time or a probability do not count.  Of frames captured at the same time the
    greatest ``frame_id`` counts.
    """
    scored = linear_scores(frames, coefficients, model, keep=("camera_id", "captured_at"))
    newest = F.max(F.struct("captured_at", "frame_id", "prob")).alias("last")
    return (scored.withColumn("prob", sigmoid("score")).where("prob IS NOT NULL AND captured_at IS NOT NULL")
            .groupBy("camera_id").agg(newest)
            .select("camera_id", "last.frame_id", "last.captured_at", "last.prob", (F.col("last.prob") <= 0.5).alias("is_open")))


def start_door_states(frames: DataFrame, coefficients: DataFrame, out_dir: str, checkpoint_location: str,
                      model: str = "linear_2", available_now: bool = False) -> StreamingQuery:
    """Start the stream; after each batch the states of all cameras are the newest table below ``out_dir``."""
    def write_states(states: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces its own table.
        states.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (latest_states(frames, coefficients, model).writeStream.outputMode("complete").foreachBatch(write_states)
              .option("checkpointLocation", checkpoint_location))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_door_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The states after the newest batch."""
    states = spark.read.parquet(out_dir)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == last).drop("batch")


def current_door_state(spark: SparkSession, tables_dir: str, model: str = "linear_2") -> DataFrame:
    """Read the unlabelled frames as a stream to its present end and return the state of every camera."""
    tables, folder = Tables(spark, tables_dir), new_folder(spark, "door-states")
    known = tables.score_frames
    # As a pattern the path may be one file or a folder of files.
    # One batch takes all files there are: every batch costs the driver the results of all state tasks.
    stream = (spark.readStream.schema(known.schema)
              .parquet(f"{tables_dir.rstrip('/')}/score_frames.[p]arquet"))
    query = start_door_states(stream, tables.coefficients, f"{folder}/states", f"{folder}/checkpoint", model, True)
    query.awaitTermination()
    return read_door_states(spark, f"{folder}/states")


CURRENT_DOOR_STATE_SQL = f"""
SELECT camera_id, frame_id, captured_at, prob, prob <= 0.5 AS is_open
FROM score_frames JOIN ({SCORE_LINEAR_SQL}) USING (frame_id) WHERE prob IS NOT NULL AND captured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY captured_at DESC, frame_id DESC) = 1
"""
