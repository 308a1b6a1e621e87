"""Starting streaming queries and reading their sinks back.

Every query records its progress in a checkpoint folder, so stopping it and
starting it again with the same folder resumes where it left off: files the
source has already listed are not read again, and a micro-batch that was cut
short is replayed into the same place.  The default trigger processes what is
available now and stops, which is how a scheduled job runs a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}

#: Name of the per-batch partition column written by ``foreachBatch`` sinks.
BATCH_COLUMN = "batch_id"


def start(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and trigger (default: available now)."""
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` and wait for it to finish (with the default trigger it
    stops once the available input is processed); errors are raised."""
    query = start(writer, checkpoint_dir, trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Rows committed by a streaming file sink (its log hides partial output)."""
    return spark.read.parquet(folder)


def read_batch_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by a per-batch ``foreachBatch`` sink, without the batch column."""
    return spark.read.parquet(folder).drop(BATCH_COLUMN)


def batch_path(folder: str, batch_id: int) -> str:
    """Folder of one micro-batch; rewriting it on replay keeps the sink exactly-once."""
    return f"{folder}/{BATCH_COLUMN}={batch_id}"


def latest_batch(spark: SparkSession, folder: str) -> str:
    """Path of the highest ``batch_id=<n>`` folder under ``folder`` whose write
    committed (it holds a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    prefix = f"{BATCH_COLUMN}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix) and name[len(prefix) :].isdigit()):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        n = int(name[len(prefix) :])
        if best is None or n > best:
            best = n
    if best is None:
        raise FileNotFoundError(f"no committed version under {folder}")
    return batch_path(folder, best)
