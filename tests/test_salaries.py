import pytest

from quarry.plans import salaries as sal
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gender_report_matches_sql(spark, which, request, scratch):
    data = request.getfixturevalue(which)
    got = sal.salary_gender_report(spark, data, out_dir=f"{scratch}/report")
    assert_same_rows(got, duck(data, sal.GENDER_REPORT_DUCKDB), ordered=True)
    again = sal.salary_report_sql(spark, data)
    assert_same_rows(again, duck(data, sal.GENDER_REPORT_DUCKDB), ordered=True)


@pytest.mark.parametrize(
    "job,sql",
    [
        (sal.salary_broadcast_join, sal.SALARY_BROADCAST_JOIN_DUCKDB),
        (sal.salary_full_join, sal.SALARY_FULL_JOIN_DUCKDB),
        (sal.salary_orphans, sal.SALARY_ORPHANS_DUCKDB),
        (sal.unpaid_employees, sal.UNPAID_EMPLOYEES_DUCKDB),
        (sal.employee_pay_totals, sal.EMPLOYEE_PAY_TOTALS_DUCKDB),
        (sal.top_paid_employees, sal.TOP_PAID_EMPLOYEES_DUCKDB),
        (sal.duplicate_payments, sal.DUPLICATE_PAYMENTS_DUCKDB),
        (sal.salary_dedup, sal.SALARY_DEDUP_DUCKDB),
        (sal.salary_log, sal.SALARY_LOG_DUCKDB),
        (sal.sql_view_select, sal.EMPLOYEES_COPY_DUCKDB),
        (sal.salary_monthly_totals, sal.SALARY_MONTHLY_TOTALS_DUCKDB),
        (sal.payments_ranked, sal.PAYMENTS_RANKED_DUCKDB),
    ],
)
def test_salary_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql), ordered=job is sal.top_paid_employees)


def test_broadcast_join_is_broadcast(spark, sf001):
    plan = sal.salary_broadcast_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_exports_round_trip(spark, odd, scratch):
    from quarry.sources.sinks import data_files

    expected = duck(odd, sal.SALARIES_COPY_DUCKDB)
    assert_same_rows(sal.parquet_overwrite_round_trip(spark, odd, f"{scratch}/ow"), expected)
    for n in (1, 3):
        folder = f"{scratch}/single{n}"
        got = sal.salaries_single_file_export(spark, odd, n=n, out_dir=folder)
        assert_same_rows(got, expected)
        assert len(data_files(spark, folder)) == n


def test_one_file_is_written_from_packed_rows(spark, scratch, monkeypatch):
    """A row of these payments, made up for the test, takes 28 bytes of values; the one task reads less than half."""
    from quarry.sources import sinks

    discard, read = sinks.workspace.discard, []

    def weigh(session, folder):
        path = session.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(session.sparkContext._jsc.hadoopConfiguration())
        read.append(files.getContentSummary(path).getLength())
        discard(session, folder)

    monkeypatch.setattr(sinks.workspace, "discard", weigh)
    rows = spark.range(0, 200_000, 1, 4).selectExpr(
        "id AS pay_id", "pmod(hash(id), 10000L) AS id", "pmod(hash(id, 1), 20000) AS salary",
        "CAST(timestamp_micros(1700000000000000 + id * 1000000 + pmod(hash(id, 2), 1000000)) AS timestamp_ntz) AS paid_at",
    )
    sinks.overwrite_parquet(rows, f"{scratch}/one", files=1)
    written = spark.read.parquet(f"{scratch}/one")
    assert len(sinks.data_files(spark, f"{scratch}/one")) == 1
    assert written.count() == 200_000 and written.exceptAll(rows).isEmpty()
    assert len(read) == 1 and 0 < read[0] < 14 * 200_000


def test_csv_append_rerun_duplicates(spark, odd, scratch):
    got = sal.report_csv_append_rerun(spark, odd, f"{scratch}/csv")
    assert_same_rows(got, duck(odd, sal.REPORT_TWICE_DUCKDB))


def test_view_select_twice(spark, sf0001):
    a = sal.sql_view_select(spark, sf0001).count()
    b = sal.sql_view_select(spark, sf0001).count()
    assert a == b > 0


def test_sequence_file_round_trip(spark, odd, scratch):
    got = sal.sequence_file_round_trip(spark, odd, f"{scratch}/seq")
    assert_same_rows(got, duck(odd, sal.SEQUENCE_PAIRS_DUCKDB))


def test_sequence_file_keeps_long_keys_and_text(spark, scratch):
    from quarry.sources import sequence

    rows = [(1, "a"), (2**40, "ü"), (1, "a"), (-5, "")]
    sequence.write_sequence_file(spark.createDataFrame(rows, "key long, value string"), f"{scratch}/s")
    back = sorted(map(tuple, sequence.read_sequence_file(spark, f"{scratch}/s").collect()))
    assert back == sorted(rows)


def test_global_rank_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    from quarry.operators.relational import global_rank

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.desc("v"), F.asc("id")], partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    by_rank = [(r["v"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank, key=lambda t: (-t[0], t[1]))


def test_shuffle_paths_match_broadcast_paths(spark, odd):
    from quarry.operators import relational as rel

    pays = sal._salaries(spark, odd)
    emps = sal._employees(spark, odd)
    expected = duck(odd, sal.GENDER_REPORT_DUCKDB)
    assert_same_rows(sal.gender_report(pays, emps, broadcast_limit=0), expected, ordered=True)
    joined = rel.inner_join_keep_keys(pays, emps, "id", "employee_id", broadcast_right=True, limit=0)
    assert_same_rows(joined, duck(odd, sal.SALARY_BROADCAST_JOIN_DUCKDB))
    assert_same_rows(rel.full_join_keep_keys(pays, emps, "id", "employee_id", limit=0), duck(odd, sal.SALARY_FULL_JOIN_DUCKDB))
    assert_same_rows(rel.anti_join(pays, emps, "id", measure_right=True, limit=0), duck(odd, sal.SALARY_ORPHANS_DUCKDB))


def test_measure_bytes_counts_variable_data(spark):
    from quarry.operators.relational import measure_bytes

    df = spark.createDataFrame([(1, "ab"), (2, None)], "k long, s string")
    assert measure_bytes(df) == (8 + 8 + 8 + 2) + (8 + 8 + 8 + 0)
