"""Text-file jobs over ``text_files(path, content)``: lines, whole files,
counts and a rewrite as a text folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.sources import sinks, text
from quarry.sources.tables import read_table

#: DuckDB: the lines of every file, the terminator rule included.
LINES_DUCKDB = r"""
WITH s AS (SELECT path, string_split_regex(content, '\r\n|\r|\n') AS parts FROM text_files),
l AS (SELECT path, CASE WHEN parts[len(parts)] = '' THEN list_slice(parts, 1, len(parts) - 1) ELSE parts END AS ls
      FROM s)
"""

TEXT_LINES_DUCKDB = LINES_DUCKDB + """
SELECT path, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no, unnest(ls) AS value FROM l
"""

WHOLE_FILES_DUCKDB = LINES_DUCKDB + """
SELECT t.path, t.content, CAST(len(l.ls) AS BIGINT) AS n_lines, CAST(length(t.content) AS BIGINT) AS n_chars
FROM text_files t JOIN l ON t.path = l.path
"""

TEXT_FILE_COUNT_DUCKDB = """
SELECT COUNT(*) AS files, COUNT(*) FILTER (WHERE content = '') AS empty_files,
       CAST(SUM(length(content)) AS BIGINT) AS chars
FROM text_files
"""

TEXT_LINES_REWRITE_DUCKDB = LINES_DUCKDB + """
SELECT CAST(SUM(len(ls)) AS BIGINT) AS lines, COUNT(*) FILTER (WHERE len(ls) > 0) AS files FROM l
"""


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files").select("path", "content")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every file: path, line_no, value."""
    return text.lines(_files(spark, data_dir))


def whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file, empty files included: path, content, n_lines, n_chars."""
    return text.whole_files(_files(spark, data_dir))


def file_counts(files: DataFrame) -> DataFrame:
    """One row: files, empty_files and chars (code points over all contents)."""
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("content") == "").alias("empty_files"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("long").alias("chars"),
    )


def text_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files read whole, empty files included."""
    return file_counts(_files(spark, data_dir))


def text_lines_rewrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line (LF-ended) into a text folder; return lines and files with a line.

    The counts come from per-file line counts (no explode), the folder from
    the exploded lines.
    """
    folder = workspace.output_dir(spark, "text_lines_rewrite", out_dir)
    files = _files(spark, data_dir)
    sinks.overwrite_text(text.lines(files), "value", folder)
    per_file = files.select(text.count_lines(F.col("content")).alias("n"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        F.count_if(F.col("n") > 0).alias("files"),
    )
