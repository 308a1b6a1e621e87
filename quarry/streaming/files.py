"""Streams of arriving files: text files split into lines, record files
decoded into typed examples.

Input streams carry one row per arrived file, ``(path, content)``, e.g. from
``spark.readStream`` over a landing folder.  A file is processed whole within
one micro-batch, so its rows never depend on which other files arrived with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import records
from quarry.sources import text
from quarry.sources import tfrecord as tfr
from quarry.streaming import runner


def text_lines(files: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines of arriving text files to a Parquet table (exactly once)."""
    writer = text.lines(files).writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return runner.run(writer, checkpoint_dir, trigger)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of whole text files arriving under ``folder`` as ``(path, content)``."""
    return spark.readStream.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def tfrecord_examples(
    files: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode arriving record files into the typed example table.

    Each micro-batch is framed and decoded once (cached), then written to its
    own batch folder in the example table and in the quarantine, which holds
    bad frames, bad tails and payloads that are not Examples.  A replayed batch
    overwrites its folders, so no row is written twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        frames = tfr.split_frames(batch).persist()
        try:
            decoded = tfr.decode_examples(records.good_frames(frames)).persist()
            try:
                records.typed_examples(decoded).write.mode("overwrite").parquet(
                    runner.batch_path(table_dir, batch_id)
                )
                bad_frames = records.frame_quarantine(frames).select(
                    "path", "record_no", "status", F.lit(None).cast("string").alias("error")
                )
                bad_examples = decoded.where(F.col("error").isNotNull()).select(
                    "path", "record_no", F.lit("not_an_example").alias("status"), "error"
                )
                bad_frames.unionByName(bad_examples).write.mode("overwrite").parquet(
                    runner.batch_path(quarantine_dir, batch_id)
                )
            finally:
                decoded.unpersist()
        finally:
            frames.unpersist()

    return runner.run(files.writeStream.foreachBatch(write_batch), checkpoint_dir, trigger)
