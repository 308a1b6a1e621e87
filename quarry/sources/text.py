"""Text files as lines or as whole contents.

From disk, :func:`read_lines` cuts large files into parts that several tasks read
at once, and numbers the lines of each file across its parts.

From a table, input rows are whole files: ``(path, content)``.  A line ends at LF, CRLF or a
lone CR; the terminator is not part of the line; text after the last
terminator is a last line, a final terminator starts no extra line, and an
empty file has no lines.  Splitting is one regex ``split`` per file followed by
``posexplode``, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import workspace
from quarry.operators.relational import broadcast_if_small

#: Line terminators, longest first so that CRLF is one terminator.
TERMINATOR = r"\r\n|\r|\n"


#: Line feed only, for formats whose lines may keep a carriage return.
LF = "\n"


def split_lines(content: Column, terminator: str = TERMINATOR) -> Column:
    """``array<string>`` of the lines of ``content`` (``terminator`` is a regex)."""
    parts = F.split(content, terminator, -1)
    last_empty = F.element_at(parts, -1) == F.lit("")
    return F.when(last_empty, F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)


def count_lines(content: Column) -> Column:
    """Number of lines of ``content`` without building the line array."""
    terminators = F.regexp_count(content, F.lit(TERMINATOR))
    open_tail = (F.length(content) > 0) & ~content.rlike(r"[\r\n]\z")
    return (terminators + F.when(open_tail, 1).otherwise(0)).cast("long")


def lines(files: DataFrame, terminator: str = TERMINATOR) -> DataFrame:
    """One row per line: ``path, line_no`` (1-based), ``value``."""
    exploded = F.posexplode(split_lines(F.col("content"), terminator)).alias("pos", "value")
    return files.select("path", exploded).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def whole_files(files: DataFrame) -> DataFrame:
    """One row per file: ``path, content, n_lines, n_chars`` (code points)."""
    return files.select(
        "path",
        "content",
        count_lines(F.col("content")).alias("n_lines"),
        F.length("content").cast("long").alias("n_chars"),
    )


def file_path() -> Column:
    """The path of a row's file as the file system names it.

    Spark reports it with special characters encoded as in a URL.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, path: str | list[str], terminator: str = TERMINATOR) -> DataFrame:
    """Every line of the files at ``path`` as ``(path, value)``, in no fixed order.

    ``path`` names files, folders or patterns.  A file of any size is read in
    parts (``spark.sql.files.maxPartitionBytes``), and a line that reaches into the
    next part is read once, where it starts.  Lines end at LF, CRLF or a lone CR,
    or with ``terminator`` LF at line feeds only.
    """
    reader = spark.read.option("lineSep", LF) if terminator == LF else spark.read
    return reader.text(path).select(file_path().alias("path"), "value")


def read_lines(spark: SparkSession, path: str | list[str], terminator: str = TERMINATOR) -> DataFrame:
    """The lines of :func:`scan_lines` with their numbers: ``path, line_no`` (1-based), ``value``.

    A first pass counts the lines of each part of a file; those before a part give
    its first line's number.  Lines are never shuffled, only one row per part is.
    """
    reader = spark.read.option("lineSep", LF) if terminator == LF else spark.read
    # A row's id holds its task above bit 33 and its place among the task's rows below.
    row = F.monotonically_increasing_id()
    rows = reader.text(path).select(
        file_path().alias("path"), F.col("_metadata.file_block_start").alias("_start"), "value", row.alias("_row")
    )
    task = F.shiftright("_row", 33)
    parts = rows.groupBy("path", "_start", task.alias("_task")).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")
    offsets = workspace.materialize(parts.select("path", "_start", "_task", before.alias("_before")), "line-offsets")
    offsets, _ = broadcast_if_small(offsets)
    numbered = rows.withColumn("_task", task).join(offsets, ["path", "_start", "_task"], "left")
    number = F.coalesce("_before", F.raise_error(F.lit("the files or their parts changed between two reads")).cast("long"))
    return numbered.select("path", (F.col("_row") + number + 1).alias("line_no"), "value")


def _visible(files: list) -> list:
    """File system entries that are files and not hidden."""
    return [file for file in files if file.isFile() and not file.getPath().getName().startswith(("_", "."))]


def _matches(spark: SparkSession, pattern: str) -> tuple[list[str], list]:
    """What to read for ``pattern`` so that no file comes twice, and the files in it.

    A matching folder stands for the files directly in it.  Hidden files are left out.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = list(fs.globStatus(root) or [])
    folders = {status.getPath().toString() for status in found if status.isDirectory()}
    single = _visible(found)
    apart = [status for status in single if status.getPath().getParent().toString() not in folders]
    inside = [file for folder in sorted(folders) for file in _visible(fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)))]
    names = [pattern] if len(apart) == len(single) else [*sorted(folders), *(status.getPath().toString() for status in apart)]
    return names, apart + inside


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that ``pattern`` reaches, in ascending order."""
    return sorted(file.getPath().toString() for file in _matches(spark, pattern)[1])


def read_whole_text_files(spark: SparkSession, pattern: str, include_empty: bool = True) -> DataFrame:
    """Read every file that ``pattern`` reaches, whole, as ``(path, content)``.

    ``pattern`` is a file, a folder or a path with wildcards; ``*`` stands for any
    characters within one name.  A folder that matches stands for the files
    directly in it.  No file comes twice.  Spark's whole-text reader returns no row
    for an empty file; with ``include_empty`` those are listed from the file system
    and added with empty content.
    """
    names, found = _matches(spark, pattern)
    empty = [file.getPath().toString() for file in found if file.getLen() == 0] if include_empty else []
    files = spark.read.text(names, wholetext=True).select(
        file_path().alias("path"), F.col("value").alias("content")
    )
    if empty:
        rows = spark.createDataFrame([(path, "") for path in empty], "path string, content string")
        files = files.unionByName(rows)
    return files
