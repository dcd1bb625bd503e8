"""Incremental ingestion of wide CSV uploads with Structured Streaming.

Upload lines arrive as Parquet files of (file_name, line_no, line) in a landing
folder, one or more files per upload.  Each micro-batch is parsed with the same
batch operator as the one-off ingest (``ingest_csv_uploads``) and appended to two
Parquet tables: typed frames and the quarantine of rejected lines.  The streaming
checkpoint records which landing files were processed, so a restarted query neither
skips nor repeats an upload.

A file's header line must land in the same micro-batch as its data lines (each
upload appended as one landing file guarantees this); otherwise its lines are
quarantined as having no header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framelab.sources.csv_uploads import ingest_csv_uploads

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def start_upload_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_location: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and then stops."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_csv_uploads(batch)
        good.write.mode("append").parquet(f"{out_dir}/uploaded_frames")
        bad.write.mode("append").parquet(f"{out_dir}/upload_quarantine")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
