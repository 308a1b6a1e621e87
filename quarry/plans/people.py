"""People CSV jobs over ``people_csv(file_name, line_no, line)``: the typed
load with malformed rows dropped, and the quarantine of dropped lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import people_csv
from quarry.sources.tables import read_table

_PARSE_DUCKDB = f"""
WITH body AS (SELECT file_name, line_no, line FROM people_csv WHERE line_no <> 1 AND line <> ''),
raw AS (
  SELECT *, regexp_matches(line, '{people_csv.TWO_FIELDS}') AS two,
         regexp_extract(line, '{people_csv.TWO_FIELDS}', 1) AS r1,
         regexp_extract(line, '{people_csv.TWO_FIELDS}', 2) AS r2
  FROM body
), val AS (
  SELECT *,
    CASE WHEN starts_with(r1, '"') THEN replace(substring(r1, 2, length(r1) - 2), '""', '"') ELSE r1 END AS v1,
    CASE WHEN starts_with(r2, '"') THEN replace(substring(r2, 2, length(r2) - 2), '""', '"') ELSE r2 END AS v2
  FROM raw
), judged AS (
  SELECT *, two AND (v2 = '' OR (regexp_matches(v2, '{people_csv.INTEGER}')
                                 AND TRY_CAST(v2 AS INTEGER) IS NOT NULL)) AS kept
  FROM val
)
"""

PEOPLE_CSV_LOAD_DUCKDB = _PARSE_DUCKDB + """
SELECT file_name, line_no, NULLIF(v1, '') AS name, CAST(NULLIF(v2, '') AS INTEGER) AS age
FROM judged WHERE kept
"""

PEOPLE_CSV_REJECTS_DUCKDB = _PARSE_DUCKDB + """
SELECT file_name, line_no, line, CASE WHEN NOT two THEN 'fields' ELSE 'age' END AS reason
FROM judged WHERE NOT kept
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_csv").select("file_name", "line_no", "line")


def people_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(file_name, line_no, name, age)`` rows of the kept CSV lines."""
    return people_csv.load(_lines(spark, data_dir))


def people_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped CSV body lines with the reason: ``fields`` or ``age``."""
    return people_csv.rejects(_lines(spark, data_dir))
