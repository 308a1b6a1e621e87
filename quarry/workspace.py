"""Where jobs put the files they write.

Every job that writes output takes an explicit folder.  When the caller does
not give one, a fresh folder is made under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage that every
executor and the driver can reach.  Nothing here falls back to a machine-local
temporary folder: a session without a checkpoint directory is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


#: Folders named by :func:`fresh_dir` and not removed yet.
_MADE: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as configured for the cluster."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write output need a shared "
            "folder; set it on the session or pass an explicit output folder"
        )
    return root.rstrip("/")


def _unused_dir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for intermediate tables of one run of ``job``."""
    folder = _unused_dir(spark, job)
    _MADE.append(folder)
    return folder


def remove_intermediate(spark: SparkSession) -> None:
    """Delete the folders that :func:`fresh_dir` has named in this process.

    Call it when the results of the jobs so far have been read or written
    elsewhere: DataFrames that still read those folders fail afterwards.
    """
    while _MADE:
        discard(spark, _MADE[-1])


def discard(spark: SparkSession, folder: str) -> None:
    """Delete one folder of :func:`fresh_dir` before the others, once no later step reads it."""
    _MADE.remove(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def kept_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """Where ``job`` keeps what later runs or other jobs look for.

    ``given`` when the caller named a folder.  Else the folder called ``job``
    under ``spark.quarry.output.dir``, or under the configured checkpoint folder
    when that is not set: the same one in every run and session.
    """
    if given:
        return given.rstrip("/")
    root = spark.conf.get("spark.quarry.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/quarry-output/{job}"


def output_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """Where one run of ``job`` leaves its results: ``given``, else an unused folder.

    Results stay until somebody deletes them; :func:`remove_intermediate` does not.
    """
    return given.rstrip("/") if given else _unused_dir(spark, job)


def materialize(df, job: str):
    """Write ``df`` once as Parquet under a fresh folder and read it back.

    This cuts the lineage like a reliable checkpoint, computes ``df`` only
    once (a checkpoint runs its input a second time to save it), and leaves a
    table on shared storage that survives the loss of any executor.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, job)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
