"""Writing tables: Parquet overwrite, n-file exports, CSV append, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import workspace

#: CSV options that keep values as stored: spaces stay, quotes are doubled, text
#: may hold line breaks, empty text is written as "" and NULL as \\N.  A text that
#: looks like this marker gets one more backslash.
CSV_VERBATIM = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\\N",
}


#: Parquet options for parts that one task gathers: neighbouring numbers and times are
#: stored as differences, which take about half the room.
GATHERED = {"compression": "zstd", "parquet.writer.version": "v2"}


def _escaped(df: DataFrame) -> DataFrame:
    """``df`` with a backslash more in texts that would be read back as NULL."""
    texts = [field.name for field in df.schema if field.dataType == T.StringType()]
    marked = {name: F.when(F.col(f"`{name}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), f"`{name}`")).otherwise(F.col(f"`{name}`")) for name in texts}
    return df.withColumns(marked) if marked else df


def _unescaped(df: DataFrame) -> DataFrame:
    texts = [field.name for field in df.schema if field.dataType == T.StringType()]
    plain = {name: F.when(F.col(f"`{name}`").rlike(r"^\\{2,}N$"), F.substring(f"`{name}`", 2, 2**31 - 1)).otherwise(F.col(f"`{name}`")) for name in texts}
    return df.withColumns(plain) if plain else df


def _spread(df: DataFrame, files: int | None) -> DataFrame:
    """Shape ``df`` into exactly ``files`` write tasks.

    ``repartition`` (not ``coalesce``) keeps the upstream stages parallel: only
    the final write runs in ``files`` tasks.
    """
    if files is None:
        return df
    if files < 1:
        raise ValueError("files must be >= 1")
    return df.repartition(files)


def overwrite_parquet(df: DataFrame, folder: str, files: int | None = None) -> None:
    """Replace ``folder`` with ``df`` as Parquet, optionally in exactly ``files`` files.

    One file is written by one task.  Many tasks pack the rows for it first, into
    Parquet parts under the checkpoint folder, so that it has less to read.
    """
    if files != 1:
        _spread(df, files).write.mode("overwrite").parquet(folder)
        return
    spark = df.sparkSession
    parts = workspace.fresh_dir(spark, "file-parts")
    df.write.options(**GATHERED).parquet(parts)
    spark.read.parquet(parts).coalesce(1).write.mode("overwrite").parquet(folder)
    workspace.discard(spark, parts)


def append_csv(df: DataFrame, folder: str, files: int | None = None) -> None:
    """Append ``df`` to ``folder`` as headerless CSV, values written verbatim."""
    _spread(_escaped(df), files).write.mode("append").options(**CSV_VERBATIM).csv(folder)


def write_csv(df: DataFrame, folder: str, header: bool = True, files: int | None = None, null: str | None = None) -> None:
    """Replace ``folder`` with ``df`` as CSV (with a header line per file).

    With ``null``, NULLs are written as that text and other texts stay as they are,
    for readers that know no marker for them.
    """
    (
        _spread(_escaped(df) if null is None else df, files)
        .write.mode("overwrite")
        .options(**CSV_VERBATIM | ({} if null is None else {"nullValue": null}))
        .option("header", "true" if header else "false")
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: str, header: bool = False) -> DataFrame:
    """Read CSV files written by this module back under a declared schema."""
    return _unescaped(
        spark.read.schema(schema)
        .options(**CSV_VERBATIM)
        .option("header", "true" if header else "false")
        .csv(folder)
    )


def overwrite_text(df: DataFrame, column: str, folder: str) -> None:
    """Replace ``folder`` with one line per row of the string ``column``, each ended by LF."""
    df.select(column).write.mode("overwrite").option("lineSep", "\n").text(folder)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in a written folder (hidden and marker files skipped)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)
