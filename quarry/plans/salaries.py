"""Payment and employee jobs: the gender salary report, its joins and exports.

Tables: ``salaries(pay_id, id, salary, paid_at)`` - payments, where a re-sent
payment repeats its whole row - and ``employees(id, name, age, gender)``.

The report joins payments to employees on ``id`` (NULL and unknown ids drop
out), groups by ``gender`` exactly as stored (NULL is one group), and ranks the
groups by total descending.  When the employee side measures small it is
broadcast and the payments are never shuffled; otherwise the payments are first
pre-aggregated per employee id, so a hot id collapses map-side before the
shuffle join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import workspace
from quarry.operators import relational as rel
from quarry.sources import sequence, sinks
from quarry.sources.tables import read_table



def report_order() -> list:
    """Report ranking: total descending with NULL last, then gender with NULL first."""
    return [F.desc_nulls_last("sum_salary"), F.asc_nulls_first("gender")]

REPORT_CSV_SCHEMA = "gender STRING, sum_salary BIGINT, avg_salary DOUBLE"

#: The gender report as one Spark SQL query over views ``salaries`` and ``employees``.
GENDER_REPORT_SPARK_SQL = """
SELECT gender, sum_salary, avg_salary,
       CAST(row_number() OVER (ORDER BY sum_salary DESC NULLS LAST, gender ASC NULLS FIRST) AS INT) AS rank
FROM (
  SELECT e.gender AS gender, SUM(s.salary) AS sum_salary, AVG(s.salary) AS avg_salary
  FROM salaries s JOIN employees e ON s.id = e.id
  GROUP BY e.gender
) totals
ORDER BY rank
"""

#: DuckDB reference for the gender report (integer sums come back as HUGEINT there).
GENDER_REPORT_DUCKDB = """
SELECT gender, CAST(sum_salary AS BIGINT) AS sum_salary, avg_salary,
       CAST(row_number() OVER (ORDER BY sum_salary DESC NULLS LAST, gender ASC NULLS FIRST) AS INTEGER) AS rank
FROM (
  SELECT e.gender AS gender, SUM(s.salary) AS sum_salary, AVG(s.salary) AS avg_salary
  FROM salaries s JOIN employees e ON s.id = e.id
  GROUP BY e.gender
) totals
ORDER BY rank
"""

EMPLOYEE_PAY_TOTALS_DUCKDB = """
SELECT e.id, e.name, e.gender, COUNT(*) AS payments, CAST(SUM(s.salary) AS BIGINT) AS total,
       MIN(s.paid_at) AS first_paid, MAX(s.paid_at) AS last_paid
FROM salaries s JOIN employees e ON s.id = e.id
GROUP BY e.id, e.name, e.gender
"""

TOP_PAID_EMPLOYEES_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, total
FROM (SELECT e.id, e.name, CAST(SUM(s.salary) AS BIGINT) AS total
      FROM salaries s JOIN employees e ON s.id = e.id GROUP BY e.id, e.name) t
ORDER BY rank LIMIT 20
"""

SALARY_BROADCAST_JOIN_DUCKDB = """
SELECT s.pay_id, s.id, s.salary, s.paid_at, e.id AS employee_id, e.name, e.age, e.gender
FROM salaries s JOIN employees e ON s.id = e.id
"""

SALARY_FULL_JOIN_DUCKDB = """
SELECT s.pay_id, s.id, s.salary, s.paid_at, e.id AS employee_id, e.name, e.age, e.gender
FROM salaries s FULL OUTER JOIN employees e ON s.id = e.id
"""

SALARY_ORPHANS_DUCKDB = """
SELECT s.* FROM salaries s
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = s.id)
"""

UNPAID_EMPLOYEES_DUCKDB = """
SELECT e.* FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM salaries s WHERE s.id = e.id)
"""

DUPLICATE_PAYMENTS_DUCKDB = """
SELECT pay_id, COUNT(*) AS copies, id, salary, paid_at
FROM salaries GROUP BY pay_id, id, salary, paid_at HAVING COUNT(*) > 1
"""

SALARY_DEDUP_DUCKDB = "SELECT DISTINCT pay_id, id, salary, paid_at FROM salaries"

SALARY_LOG_DUCKDB = """
SELECT pay_id, salary, CASE WHEN salary > 0 THEN ln(salary) END AS log_salary FROM salaries
"""

SALARIES_COPY_DUCKDB = "SELECT pay_id, id, salary, paid_at FROM salaries"

EMPLOYEES_COPY_DUCKDB = "SELECT id, name, age, gender FROM employees"

REPORT_TWICE_DUCKDB = f"""
SELECT gender, sum_salary, avg_salary FROM ({GENDER_REPORT_DUCKDB}) r
UNION ALL
SELECT gender, sum_salary, avg_salary FROM ({GENDER_REPORT_DUCKDB}) r
"""


def _salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salaries").select("pay_id", "id", "salary", "paid_at")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").select("id", "name", "age", "gender")


# --------------------------------------------------------------------------- report


def gender_totals(
    salaries: DataFrame, employees: DataFrame, broadcast_limit: int = rel.DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Per gender: ``sum_salary`` (long) and ``avg_salary`` over joined payments.

    Sum and mean skip NULL salaries and are NULL for a group without any.
    """
    dim = employees.select("id", "gender")
    dim_b, small = rel.broadcast_if_small(dim, broadcast_limit)
    if small:
        per_gender = (
            salaries.select("id", "salary")
            .join(dim_b, "id")
            .groupBy("gender")
            .agg(F.sum("salary").alias("sum_salary"), F.count("salary").alias("n"))
        )
    else:
        per_id = (
            salaries.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.sum("salary").alias("s"), F.count("salary").alias("c"))
        )
        per_gender = (
            per_id.join(dim, "id")
            .groupBy("gender")
            .agg(F.sum("s").alias("sum_salary"), F.sum("c").alias("n"))
        )
    return per_gender.select(
        "gender",
        F.col("sum_salary").cast("long").alias("sum_salary"),
        F.when(F.col("n") > 0, F.col("sum_salary") / F.col("n")).alias("avg_salary"),
    )


def gender_report(
    salaries: DataFrame, employees: DataFrame, broadcast_limit: int = rel.DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """The ranked gender report: gender, sum_salary, avg_salary, rank."""
    totals = gender_totals(salaries, employees, broadcast_limit)
    return rel.rank_rows(totals, report_order()).select(
        "gender", "sum_salary", "avg_salary", "rank"
    )


def append_report_csv(report: DataFrame, folder: str) -> None:
    """Append the report as one headerless CSV file (gender, sum_salary, avg_salary).

    Leading and trailing spaces are written as stored, so ``' Male'`` and
    ``'Male'`` stay distinct groups after a round trip.
    """
    sinks.append_csv(report.select("gender", "sum_salary", "avg_salary"), folder, files=1)


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of appended report CSV files back with the report schema."""
    return sinks.read_csv(spark, folder, REPORT_CSV_SCHEMA)


def salary_gender_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: the gender report, appended to a CSV folder and returned in rank order.

    The report is computed once and written to the work folder, so the CSV
    append and the returned rows come from the same result.  Each run adds one
    headerless CSV file to ``out_dir``; a rerun adds a second copy.
    """
    report = workspace.materialize(gender_report(_salaries(spark, data_dir), _employees(spark, data_dir)), "gender-report")
    append_report_csv(report, workspace.kept_dir(spark, "salary_gender_report", out_dir))
    return report.orderBy("rank")


def salary_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender report as one SQL query over session views of both tables."""
    _salaries(spark, data_dir).createOrReplaceTempView("salaries")
    _employees(spark, data_dir).createOrReplaceTempView("employees")
    return spark.sql(GENDER_REPORT_SPARK_SQL)


def report_csv_append_rerun(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the report's CSV append twice on one folder and read the folder back."""
    folder = workspace.output_dir(spark, "report_csv_append_rerun", out_dir)
    for _ in range(2):
        salary_gender_report(spark, data_dir, folder)
    return read_report_csv(spark, folder)


SALARY_MONTHLY_TOTALS_DUCKDB = """
SELECT CAST(date_trunc('month', s.paid_at) AS TIMESTAMP) AS month, e.gender AS gender, COUNT(*) AS payments,
       CAST(SUM(s.salary) AS BIGINT) AS sum_salary, AVG(s.salary) AS avg_salary
FROM salaries s JOIN employees e ON s.id = e.id
GROUP BY 1, 2
"""


def month_start(ts: F.Column) -> F.Column:
    """First instant of the calendar month of a local (time-zone-free) timestamp."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)


def monthly_totals(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Per (calendar month of ``paid_at``, gender): payments, total and mean salary.

    Payments are pre-aggregated per (id, month) before they meet the employee
    table, so the join sees one row per employee and month.
    """
    per_id_month = (
        salaries.where(F.col("id").isNotNull())
        .groupBy("id", month_start(F.col("paid_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("p"), F.sum("salary").alias("s"), F.count("salary").alias("c"))
    )
    per_gender = (
        per_id_month.join(employees.select("id", "gender"), "id")
        .groupBy("month", "gender")
        .agg(F.sum("p").alias("payments"), F.sum("s").cast("long").alias("sum_salary"), F.sum("c").alias("n"))
    )
    return per_gender.select(
        "month",
        "gender",
        "payments",
        "sum_salary",
        F.when(F.col("n") > 0, F.col("sum_salary") / F.col("n")).alias("avg_salary"),
    )


def salary_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per gender over the whole payment table (no lateness cut)."""
    return monthly_totals(_salaries(spark, data_dir), _employees(spark, data_dir))


# --------------------------------------------------------------------------- joins


def salary_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments joined to employees with the (size-checked) employee side broadcast."""
    return rel.inner_join_keep_keys(
        _salaries(spark, data_dir), _employees(spark, data_dir), "id", "employee_id", broadcast_right=True
    )


def salary_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of payments and employees on id, both id columns kept."""
    return rel.full_join_keep_keys(_salaries(spark, data_dir), _employees(spark, data_dir), "id", "employee_id")


def salary_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose id matches no employee, NULL ids included."""
    return rel.anti_join(_salaries(spark, data_dir), _employees(spark, data_dir), "id", measure_right=True)


def unpaid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with no payment at all (NULL payment ids affect nothing)."""
    return rel.anti_join(_employees(spark, data_dir), _salaries(spark, data_dir), "id")


# --------------------------------------------------------------------------- per employee


def pay_totals(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Per paid employee: payments, total, first and last payment time.

    Payments are aggregated per id before the join, so the join sees one row
    per id instead of every payment.
    """
    per_id = (
        salaries.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("salary").cast("long").alias("total"),
            F.min("paid_at").alias("first_paid"),
            F.max("paid_at").alias("last_paid"),
        )
    )
    return employees.select("id", "name", "gender").join(per_id, "id").select(
        "id", "name", "gender", "payments", "total", "first_paid", "last_paid"
    )


def employee_pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee with at least one payment: count, total and time span."""
    return pay_totals(_salaries(spark, data_dir), _employees(spark, data_dir))


def top_paid_employees(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` employees with the largest total pay (NULL last, ties by id)."""
    totals = pay_totals(_salaries(spark, data_dir), _employees(spark, data_dir))
    ranked = rel.top_n(totals, [F.desc_nulls_last("total"), F.asc("id")], n)
    return ranked.select("rank", "id", "name", "total")


PAYMENTS_RANKED_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, pay_id) AS BIGINT) AS rank,
       pay_id, id, salary, paid_at
FROM salaries
"""


def payments_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its position when ordered by salary descending (NULL
    last), then pay_id; numbered across partitions, not in a single one."""
    order = [F.desc_nulls_last("salary"), F.asc("pay_id")]
    ranked = rel.global_rank(_salaries(spark, data_dir), order)
    return ranked.select("rank", "pay_id", "id", "salary", "paid_at")


# --------------------------------------------------------------------------- copies


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments received more than once, with their number of copies."""
    return (
        _salaries(spark, data_dir)
        .groupBy("pay_id", "id", "salary", "paid_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("pay_id", "copies", "id", "salary", "paid_at")
    )


def salary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payment row once (NULLs compare equal)."""
    return _salaries(spark, data_dir).distinct()


def salary_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of each payment amount; NULL for NULL, zero or negative amounts."""
    s = _salaries(spark, data_dir)
    return s.select("pay_id", "salary", F.when(F.col("salary") > 0, F.ln("salary")).alias("log_salary"))


# --------------------------------------------------------------------------- exports


def parquet_overwrite_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write payments to a folder twice in overwrite mode and read it back."""
    folder = workspace.output_dir(spark, "parquet_overwrite_round_trip", out_dir)
    salaries = _salaries(spark, data_dir)
    for _ in range(2):
        sinks.overwrite_parquet(salaries, folder)
    return spark.read.parquet(folder)


def salaries_single_file_export(
    spark: SparkSession, data_dir: str, n: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Export payments into a folder holding exactly ``n`` Parquet files, read back."""
    folder = workspace.output_dir(spark, "salaries_single_file_export", out_dir)
    sinks.overwrite_parquet(_salaries(spark, data_dir), folder, files=n)
    return spark.read.parquet(folder)


# --------------------------------------------------------------------------- SQL view

_VIEW_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def select_from_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` under ``view_name`` (replacing it) and select all columns via SQL."""
    if not _VIEW_NAME.match(view_name):
        raise ValueError(f"not a plain view name: {view_name!r}")
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(f"SELECT * FROM `{view_name}`")


def sql_view_select(spark: SparkSession, data_dir: str, view_name: str = "people_view") -> DataFrame:
    """Employees registered as a session view and read back with ``SELECT *``."""
    return select_from_view(_employees(spark, data_dir), view_name)


# --------------------------------------------------------------------------- SequenceFile

SEQUENCE_PAIRS_DUCKDB = """
SELECT pay_id AS key, COALESCE(CAST(salary AS VARCHAR), '') AS value FROM salaries
"""


def payment_pairs(salaries: DataFrame) -> DataFrame:
    """``(key, value)`` pairs: pay_id and the salary as decimal text ('' when NULL)."""
    return salaries.select(
        F.col("pay_id").alias("key"), F.coalesce(F.col("salary").cast("string"), F.lit("")).alias("value")
    )


def sequence_file_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write payment pairs as a SequenceFile folder and read them back."""
    folder = workspace.output_dir(spark, "sequence_file_round_trip", out_dir)
    sequence.write_sequence_file(payment_pairs(_salaries(spark, data_dir)), folder)
    return sequence.read_sequence_file(spark, folder)


# --------------------------------------------------------------------------- outliers

SALARY_OUTLIERS_DUCKDB = """
WITH once AS (SELECT DISTINCT pay_id, id, salary, paid_at FROM salaries WHERE id IS NOT NULL AND salary IS NOT NULL),
q AS (SELECT id, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3 FROM once GROUP BY id)
SELECT pay_id, once.id, salary, paid_at, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM once JOIN q ON once.id = q.id WHERE salary < q1 - 1.5 * (q3 - q1) OR salary > q3 + 1.5 * (q3 - q1)
"""


def usual_ranges(payments: DataFrame, factor: float = 1.5) -> DataFrame:
    """Per employee id the range that payments usually lie in: ``id, low, high``.

    It reaches ``factor`` times the distance between the quartiles beyond them.
    Quartiles are exact and interpolated.  Equal amounts of an employee are counted
    first, so one with very many payments hands on few rows.
    """
    counted = payments.groupBy("id", "salary").agg(F.count("*").alias("n"))
    quartiles = F.expr("percentile(salary, array(0.25, 0.75), n)")
    found = counted.groupBy("id").agg(quartiles.alias("q"))
    reach = factor * (F.col("q")[1] - F.col("q")[0])
    return found.select("id", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))


def salary_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Payments outside their employee's usual range, such as typing errors and reversals.

    Re-sent payments count once; payments without an id or amount are left out.
    """
    payments = read_table(spark, data_dir, "salaries").select("pay_id", "id", "salary", "paid_at")
    once = payments.where("id is not null and salary is not null").dropDuplicates(["pay_id"])
    ranges = usual_ranges(once.select("id", "salary"), factor)
    outside = (F.col("salary") < F.col("low")) | (F.col("salary") > F.col("high"))
    return once.join(ranges, "id").where(outside).select("pay_id", "id", "salary", "paid_at", "low", "high")
