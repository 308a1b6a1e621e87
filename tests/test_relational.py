"""Generic relational operators on small tables built in the tests."""

from pyspark.sql import functions as F

from quarry.operators import relational as rel


def test_counts_treat_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",), (None,)], "g string")
    assert rel.count_rows(df).first()["rows"] == 5
    assert rel.distinct_count(df, ["g"]).first()["distinct_values"] == 3


def test_semi_and_anti_joins_with_null_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (2, "w")], "id int, v string")
    right = spark.createDataFrame([(2,), (None,), (3,)], "id int")
    semi = sorted(tuple(r) for r in rel.semi_join(left, right, "id").collect())
    assert semi == [(2, "w"), (2, "y")]
    anti = sorted((tuple(r) for r in rel.anti_join(left, right, "id").collect()), key=str)
    assert anti == sorted([(1, "x"), (None, "z")], key=str)
    assert rel.anti_join(left, right, "id").columns == ["id", "v"]


def test_full_join_keeps_both_keys(spark):
    left = spark.createDataFrame([(1, 10), (4, 40), (None, 50), (1, 11)], "id int, s int")
    right = spark.createDataFrame([(1, "a"), (5, "e")], "id int, name string")
    rows = sorted((tuple(r) for r in rel.full_join_keep_keys(left, right, "id", "rid").collect()), key=str)
    assert rows == sorted(
        [(1, 10, 1, "a"), (1, 11, 1, "a"), (4, 40, None, None), (None, 50, None, None), (None, None, 5, "e")], key=str
    )


def test_top_n_edges(spark):
    df = spark.range(0, 50).select((F.col("id") % 7).alias("g"), "id")
    assert rel.top_n(df, [F.desc("g"), F.asc("id")], 0).count() == 0
    top = rel.top_n(df, [F.desc("g"), F.asc("id")], 3).collect()
    assert [(r["rank"], r["g"], r["id"]) for r in top] == [(1, 6, 6), (2, 6, 13), (3, 6, 20)]
    assert rel.top_n(df, [F.asc("id")], 500).count() == 50
