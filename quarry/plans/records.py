"""Record-file jobs over ``tfrecord_files(path, content)``: frames, file
health, typed examples and a readable dump, each with a quarantine.

Frame splitting and Example decoding run in Python, so their results are
written once per run and read back: every later step (good rows, quarantine,
health counts) scans the written table instead of decoding again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import workspace
from quarry.functions.checks import fail_where
from quarry.sources import record_source
from quarry.sources import tfrecord as tfr
from quarry.sources.tables import read_table

#: The features of the record files, as typed columns.
EXAMPLE_COLUMNS = (
    "device_id string, label bigint, score float, embedding array<float>, tags array<string>, counts array<bigint>"
)
EXAMPLE_NAMES = [column.split()[0] for column in EXAMPLE_COLUMNS.split(", ")]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tfrecord_files").select("path", "content")


def write_frames(files: DataFrame, folder: str) -> DataFrame:
    """Split ``files`` into frames, write them to ``folder`` and read them back."""
    tfr.split_frames(files).write.mode("overwrite").parquet(folder)
    return files.sparkSession.read.parquet(folder)


def frame_quarantine(frames: DataFrame) -> DataFrame:
    """Frames that failed a check: bad payload checksums and bad tails."""
    return frames.where(F.col("status").isin(tfr.BAD_CHECKSUM, tfr.BAD_TAIL)).select(
        "path", "record_no", "status", "payload"
    )


def good_frames(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("status") == tfr.GOOD).select("path", "record_no", "payload")


def typed_examples(decoded: DataFrame) -> DataFrame:
    """Typed feature columns of valid Examples (NULL for a missing feature or
    another list kind; empty lists give NULL scalars and empty arrays)."""
    f = tfr.feature
    return decoded.where(F.col("error").isNull()).select(
        "path",
        "record_no",
        tfr.first(f("device_id")["text_list"]).alias("device_id"),
        tfr.first(f("label")["int64_list"]).alias("label"),
        tfr.first(f("score")["float_list"]).alias("score"),
        f("embedding")["float_list"].alias("embedding"),
        f("tags")["text_list"].alias("tags"),
        f("counts")["int64_list"].alias("counts"),
    )


def decode_frames(frames: DataFrame, folder: str) -> DataFrame:
    """Decode the good frames once into ``folder`` and read them back; payloads
    that are not valid Examples are written to ``<folder>_quarantine``."""
    spark = frames.sparkSession
    tfr.decode_examples(good_frames(frames)).write.mode("overwrite").parquet(folder)
    decoded = spark.read.parquet(folder)
    decoded.where(F.col("error").isNotNull()).select("path", "record_no", "error").write.mode(
        "overwrite"
    ).parquet(folder + "_quarantine")
    return decoded


def tfrecord_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good frames ``(path, record_no, payload)``; bad frames and tails are quarantined."""
    folder = workspace.output_dir(spark, "tfrecord_frames", out_dir)
    frames = write_frames(_files(spark, data_dir), f"{folder}/frames")
    frame_quarantine(frames).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return good_frames(frames)


def file_health(frames: DataFrame) -> DataFrame:
    """Per file: bytes, good frames, bad checksums and whether it ends in a bad tail."""
    return frames.groupBy("path").agg(
        F.max("file_bytes").alias("bytes"),
        F.count_if(F.col("status") == tfr.GOOD).alias("good"),
        F.count_if(F.col("status") == tfr.BAD_CHECKSUM).alias("bad_checksum"),
        F.coalesce(F.bool_or("truncated"), F.lit(False)).alias("truncated"),
    )


def tfrecord_file_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per record file, empty files included."""
    folder = workspace.output_dir(spark, "tfrecord_file_health", out_dir)
    return file_health(write_frames(_files(spark, data_dir), f"{folder}/frames"))


def tfrecord_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed example rows of every good frame holding a valid Example.

    Frames are split, checked and decoded in one pass.  Bad frames, bad tails and
    payloads that are not Examples are written to ``quarantine``.
    """
    folder = workspace.output_dir(spark, "tfrecord_examples", out_dir)
    tfr.typed_records(_files(spark, data_dir), EXAMPLE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/records")
    return good_examples(spark.read.parquet(f"{folder}/records"), f"{folder}/quarantine").select("path", "record_no", *EXAMPLE_NAMES)


def good_examples(records: DataFrame, quarantine_dir: str) -> DataFrame:
    """The typed rows of good records; the others are written to ``quarantine_dir``."""
    bad = records.where(F.col("status") != tfr.GOOD).select("path", "record_no", "status", "error", "payload")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return records.where(F.col("status") == tfr.GOOD)


def tfrecord_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode record files, write the typed examples as record files and read those again.

    The files are added to a new folder, ``written`` under the output folder.  Returns the
    examples that they hold; a written frame that does not read back well fails the job.
    """
    folder = workspace.output_dir(spark, "tfrecord_round_trip", out_dir)
    examples = tfrecord_examples(spark, data_dir, f"{folder}/first").select(*EXAMPLE_NAMES)
    record_source.write_records(tfr.encode_rows(examples), f"{folder}/written")
    again = record_source.scan_records(spark, f"{folder}/written", EXAMPLE_COLUMNS)
    message = F.concat(F.lit("a written record is "), "status", F.lit(": "), "path")
    return fail_where(again, F.col("status") != tfr.GOOD, message).select(*EXAMPLE_NAMES)


def tfrecord_feature_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valid Example's features as JSON text in name order."""
    folder = workspace.output_dir(spark, "tfrecord_feature_dump", out_dir)
    frames = write_frames(_files(spark, data_dir), f"{folder}/frames")
    frame_quarantine(frames).select("path", "record_no").write.mode("overwrite").parquet(f"{folder}/quarantine")
    decoded = decode_frames(frames, f"{folder}/examples")
    return decoded.where(F.col("error").isNull()).select(
        "path", "record_no", tfr.features_json(F.col("features")).alias("text")
    )


def score_auc(examples: DataFrame) -> DataFrame:
    """How well ``score`` ranks examples with ``label`` 1 above those with label 0.

    One row: ``examples`` used, ``skipped`` (another label, or no score), ``positives`` and
    ``auc``, the share of pairs of a positive and a negative in which the positive has
    the higher score, equal scores counting half.  It is NULL without such pairs.

    Examples are counted per score first.  The negatives below a score are summed over
    ranges of scores, so no task sees all scores.
    """
    score = F.col("score").cast("double")
    usable = F.coalesce(F.col("label").isin(0, 1) & score.isNotNull() & ~F.isnan(score), F.lit(False))
    totals = examples.agg(F.count_if(usable).alias("examples"), F.count_if(~usable).alias("skipped")).first()
    positive = F.count_if(F.col("label") == 1).alias("p")
    # Adding zero makes 0.0 of -0.0, so both are one score.
    scores = examples.where(usable).groupBy((score + F.lit(0.0)).alias("s")).agg(positive, F.count_if(F.col("label") == 0).alias("n"))
    ranged = scores.repartitionByRange("s").withColumn("part", F.spark_partition_id())
    ranged = workspace.materialize(ranged, "score-counts")
    parts = ranged.groupBy("part").agg(F.sum("n").alias("all"))
    before = F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = Window.partitionBy("part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("n").over(inside), F.lit(0)) + F.col("before")
    counted = ranged.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select("p", "n", lower.alias("lower"))
    won = F.sum(F.col("p").cast("double") * (F.col("lower") + F.col("n") / 2))
    pairs = F.sum("p").cast("double") * F.sum("n")
    return counted.agg(F.coalesce(F.sum("p"), F.lit(0)).alias("positives"), F.when(pairs > 0, won / pairs).alias("auc")).select(
        F.lit(totals["examples"]).alias("examples"), F.lit(totals["skipped"]).alias("skipped"), "positives", "auc"
    )


def record_score_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranking quality of the scores stored in record files."""
    return score_auc(tfrecord_examples(spark, data_dir, out_dir).select("label", "score"))
