"""Golden results on the four-employee payment example (rows built in the test)."""

from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.plans import salaries as sal

EMPLOYEES = [(1, "Mike", 28, "Male"), (2, "Lily", 30, "Female"), (3, "Raymond", 26, "Male"), (5, "Dave", 36, "Male")]
PAYMENTS = [(1, 26000), (2, 30000), (4, 25000), (3, 20000)]


def _tables(spark):
    employees = spark.createDataFrame(EMPLOYEES, "id long, name string, age int, gender string")
    salaries = spark.createDataFrame(PAYMENTS, "id long, salary int")
    return salaries, employees


def test_report(spark):
    salaries, employees = _tables(spark)
    got = [tuple(r) for r in sal.gender_report(salaries, employees).collect()]
    assert got == [("Male", 46000, 23000.0, 1), ("Female", 30000, 30000.0, 2)]


def test_joins(spark):
    salaries, employees = _tables(spark)
    inner = rel.inner_join_keep_keys(salaries, employees, "id", "employee_id", broadcast_right=True)
    assert sorted(r["id"] for r in inner.collect()) == [1, 2, 3]
    full = rel.full_join_keep_keys(salaries, employees, "id", "employee_id").collect()
    assert len(full) == 5
    assert {(r["id"], r["employee_id"]) for r in full} == {(1, 1), (2, 2), (3, 3), (4, None), (None, 5)}
    anti = [tuple(r) for r in rel.anti_join(salaries, employees, "id").collect()]
    assert anti == [(4, 25000)]


def test_report_edge_rows(spark):
    # Rows made up for the test: a NULL key on each side, a repeated key, a NULL
    # salary and a group whose salaries are all NULL.
    employees = spark.createDataFrame(
        [(1, "M"), (2, "F"), (3, None), (4, "X"), (None, "M")], "id long, gender string"
    )
    salaries = spark.createDataFrame(
        [(1, 10), (1, 10), (2, None), (2, 5), (3, 7), (None, 99), (4, None), (9, 1)], "id long, salary int"
    )
    got = {r["gender"]: (r["sum_salary"], r["avg_salary"], r["rank"]) for r in sal.gender_report(salaries, employees).collect()}
    assert got == {"M": (20, 10.0, 1), None: (7, 7.0, 2), "F": (5, 5.0, 3), "X": (None, None, 4)}
    empty = salaries.where(F.lit(False))
    assert sal.gender_report(empty, employees).count() == 0
