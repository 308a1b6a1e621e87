"""Headed ``name,age`` CSV lines under a declared schema, malformed rows dropped.

Input rows are lines of CSV files: ``(file_name, line_no, line)``.  Line 1 of
each file is the header and is skipped whatever it says; empty lines are
ignored.  A line is split at commas, where a field wrapped in double quotes may
hold commas and a doubled quote inside stands for one quote; nothing is
trimmed.  A line is kept when it has exactly two fields and the second is empty
or a 32-bit integer (optional sign, then digits).

The whole rule is one anchored regular expression evaluated per line in the
JVM.  Unlike a CSV reader in drop-malformed mode, the kept rows do not depend on
which columns a query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import text

#: One CSV field: a quoted field (doubled quotes inside), or an unquoted one
#: that does not start with a quote and holds no comma (possibly empty).
FIELD = r'("(?:[^"]|"")*"|(?:[^",][^,]*)?)'

#: A line of exactly two fields; groups 1 and 2 are the raw fields.  ``\z``
#: anchors at the very end, so a trailing carriage return stays in the field.
TWO_FIELDS = "^" + FIELD + "," + FIELD + r"\z"

#: The same line for Spark.  The possessive repetitions never go back, so a
#: quoted field may be of any length.
LONG_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?:[^",][^,]*+)?+)'
LONG_TWO_FIELDS = "^" + LONG_FIELD + "," + LONG_FIELD + r"\z"

INTEGER = r"^[+-]?[0-9]+\z"

SCHEMA = "file_name string, line_no bigint, name string, age int"


def unquote(raw: Column) -> Column:
    """Value of a raw field: quotes removed and doubled quotes halved."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def _fields(lines: DataFrame) -> DataFrame:
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    raw = body.select(
        "file_name",
        "line_no",
        "line",
        F.col("line").rlike(LONG_TWO_FIELDS).alias("two_fields"),
        F.regexp_extract("line", LONG_TWO_FIELDS, 1).alias("_raw1"),
        F.regexp_extract("line", LONG_TWO_FIELDS, 2).alias("_raw2"),
    )
    values = raw.select(
        "file_name",
        "line_no",
        "line",
        "two_fields",
        unquote(F.col("_raw1")).alias("_name"),
        unquote(F.col("_raw2")).alias("_age"),
    )
    age_ok = (F.col("_age") == "") | (
        F.col("_age").rlike(INTEGER) & F.expr("try_cast(_age AS INT)").isNotNull()
    )
    return values.select("*", (F.col("two_fields") & age_ok).alias("kept"))


def load(lines: DataFrame) -> DataFrame:
    """Kept rows: ``file_name, line_no, name`` (NULL if empty), ``age`` (NULL if empty)."""
    f = _fields(lines).where("kept")
    return f.select(
        "file_name",
        "line_no",
        F.when(F.col("_name") == "", None).otherwise(F.col("_name")).alias("name"),
        F.when(F.col("_age") == "", None).otherwise(F.expr("try_cast(_age AS INT)")).alias("age"),
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Dropped body lines with ``reason``: ``fields`` or ``age``."""
    f = _fields(lines).where(~F.col("kept"))
    reason = F.when(~F.col("two_fields"), F.lit("fields")).otherwise(F.lit("age"))
    return f.select("file_name", "line_no", "line", reason.alias("reason"))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files under ``folder`` as ``(file_name, line_no, line)`` rows.

    Large files are read in parts.  Lines end at LF, CRLF or CR and are numbered in
    each file, so line 1 of every file - its header - is known.
    """
    lines = text.read_lines(spark, folder)
    return lines.select(F.col("path").alias("file_name"), "line_no", F.col("value").alias("line"))
