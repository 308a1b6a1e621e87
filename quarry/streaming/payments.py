"""Streams of arriving payments: a running gender report, de-duplication of
re-sent payments, and monthly totals closed by event time.

Input streams carry payment rows ``(pay_id, id, salary, paid_at)`` in arrival
order; employees is a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming import runner


def gender_report(
    payments: DataFrame, employees: DataFrame, report_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the gender report up to date: after each micro-batch the whole
    report (gender, sum_salary, avg_salary, payments) is published as a new
    version ``<report_dir>/batch_id=<n>``; :func:`latest_report` reads the
    newest committed version, so readers never see a half-written report.

    The running sums live in the query's state store, so a restart continues
    from the last committed batch without counting any payment twice; a
    replayed batch rewrites its own version.
    """
    joined = payments.select("id", "salary").join(employees.select("id", "gender"), "id")
    totals = joined.groupBy("gender").agg(
        F.sum("salary").cast("long").alias("sum_salary"),
        F.count("salary").alias("_n"),
        F.count(F.lit(1)).alias("payments"),
    )
    report = totals.select(
        "gender",
        "sum_salary",
        F.when(F.col("_n") > 0, F.col("sum_salary") / F.col("_n")).alias("avg_salary"),
        "payments",
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(runner.batch_path(report_dir, batch_id))

    return runner.run(report.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir, trigger)


def latest_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The newest completely written version of a published report."""
    return spark.read.parquet(runner.latest_batch(spark, report_dir))


def dedup(payments: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each payment once: a row whose ``pay_id`` has arrived before is dropped.

    The set of seen ``pay_id`` values is kept in the state store for good, as
    a copy may arrive at any time; on large streams run the session with the
    RocksDB state store provider so that this state lives on disk.
    """
    first = payments.dropDuplicates(["pay_id"])
    writer = first.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return runner.run(writer, checkpoint_dir, trigger)


def monthly_totals(
    payments: DataFrame,
    employees: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "90 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append per (month, gender) totals once a month is closed by event time.

    A month closes when a payment has been seen that is more than ``lateness``
    past its end, so every month stays open equally long; payments for a closed
    month that arrive afterwards are dropped as too late.  The last months of a
    finished stream stay open and are not in the table.  Rows: month, gender,
    payments, sum_salary, avg_salary.
    """
    joined = payments.select("id", "salary", "paid_at").join(employees.select("id", "gender"), "id")
    timed = joined.withColumn("paid_at", F.col("paid_at").cast("timestamp")).withWatermark("paid_at", lateness)
    # Grouping by the month's last instant as event time closes it by its end, not its start.
    end = F.date_trunc("month", F.col("paid_at")) + F.expr("interval 1 month") - F.expr("interval 1 microsecond")
    delay = timed.schema["paid_at"].metadata
    totals = timed.withColumn("end", end.alias("end", metadata=delay)).groupBy("end", "gender").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("salary").cast("long").alias("sum_salary"),
        F.count("salary").alias("_n"),
    )
    out = totals.select(
        F.date_trunc("month", F.col("end")).cast("timestamp_ntz").alias("month"),
        "gender",
        "payments",
        "sum_salary",
        F.when(F.col("_n") > 0, F.col("sum_salary") / F.col("_n")).alias("avg_salary"),
    )
    writer = out.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return runner.run(writer, checkpoint_dir, trigger)
