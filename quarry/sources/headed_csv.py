"""CSV files with a header line, every column as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import text

HEADED = {"header": True, "inferSchema": False, "escape": '"'}


def _header(spark: SparkSession, path: str) -> str:
    """The first line of a file, read alone; empty for an empty file."""
    jvm = spark.sparkContext._jvm
    name = jvm.org.apache.hadoop.fs.Path(path)
    stream = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(name)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def read_csv_text(spark: SparkSession, pattern: str) -> DataFrame:
    """Headed CSV files as one table whose columns all hold text.

    ``pattern`` is a file, a folder or a path with wildcards.  Columns are found by
    their names in each file's header, so files may have them in different order; a
    column that a file lacks is NULL there.  They come in the order of the first
    file by name, followed by those that only later files have.

    Values are not interpreted: ``NA`` stays text and spaces are kept.  An empty field is
    NULL.  A field in double quotes may hold commas and doubled quotes, but no line
    break, so large files are read in parts.  Files are grouped by header, and each
    group is one scan; only the header lines are read beforehand.
    """
    groups: dict[str, list[str]] = {}
    for path in text.list_files(spark, pattern):
        header = _header(spark, path)
        if header:
            groups.setdefault(header, []).append(path)
    if not groups:
        raise ValueError(f"no CSV file with a header at {pattern}")

    def read(paths: list[str]) -> DataFrame:
        names = spark.read.options(**HEADED).csv(paths[0]).schema
        return spark.read.options(**HEADED).schema(names).csv(paths)

    tables = map(read, groups.values())
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)
