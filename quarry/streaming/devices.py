"""Streams of arriving device feature files: ingest into a pair table with a
quarantine, and alerts for watchlisted devices.

Input streams carry feature lines ``(file_name, line_no, line)``, each source
file arriving whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import bloom
from quarry.operators import relational as rel
from quarry.sources import tsv
from quarry.streaming import runner


def feature_ingest(
    lines: DataFrame, pairs_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append valid pairs and rejected lines of arriving files to tables of their own.

    Each micro-batch has a folder in both tables.  A batch that is replayed after a stop
    overwrites its folders, so no line is lost or written twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tsv.ingest(batch, runner.batch_path(pairs_dir, batch_id), runner.batch_path(quarantine_dir, batch_id))

    return runner.run(lines.writeStream.foreachBatch(write_batch), checkpoint_dir, trigger)


def watchlist_alerts(
    lines: DataFrame,
    keys: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    fpp: float = 0.01,
    broadcast_limit: int = rel.DEFAULT_BROADCAST_LIMIT,
) -> StreamingQuery:
    """Append one alert per arriving pair whose imei is a watchlist key.

    ``keys`` is a static table of keys (``imei``).  When the distinct keys
    measure small they are broadcast and the stream-static semi-join runs
    where the pairs are read.  Otherwise a Bloom filter over them is built
    when the query starts and, if it is small enough to ship with the tasks,
    every arriving pair is tested where it is read, so only the survivors are
    shuffled into the exact semi-join.
    """
    pairs = tsv.valid_pairs(lines)
    distinct_keys = keys.select("imei").distinct()
    keys_side, small = rel.broadcast_if_small(distinct_keys, broadcast_limit)
    if not small:
        screen = bloom.build(distinct_keys, "imei", "string", fpp)
        if bloom.can_inline(screen):
            pairs = bloom.might_contain(screen, pairs, "imei", "_maybe", row_wise=True).where("_maybe").drop("_maybe")
    alerts = pairs.join(keys_side, "imei", "left_semi").select("file_name", "line_no", "imei", "feature")
    writer = alerts.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return runner.run(writer, checkpoint_dir, trigger)
