import pytest

from quarry.plans import people, texts
from quarry.sources import people_csv, text
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (texts.text_lines, texts.TEXT_LINES_DUCKDB),
        (texts.whole_files, texts.WHOLE_FILES_DUCKDB),
        (texts.text_file_count, texts.TEXT_FILE_COUNT_DUCKDB),
        (people.people_csv_load, people.PEOPLE_CSV_LOAD_DUCKDB),
        (people.people_csv_rejects, people.PEOPLE_CSV_REJECTS_DUCKDB),
    ],
)
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))


def test_rewrite(spark, odd, scratch):
    folder = f"{scratch}/lines"
    got = texts.text_lines_rewrite(spark, odd, folder)
    assert_same_rows(got, duck(odd, texts.TEXT_LINES_REWRITE_DUCKDB))
    written = sorted(r["value"] for r in spark.read.text(folder).collect())
    expected = sorted(r["value"] for r in texts.text_lines(spark, odd).collect())
    assert written == expected


def test_line_rule(spark):
    # File contents made up for the test.
    files = [("a", "x\ny"), ("b", "x\r\ny\r\n"), ("c", ""), ("d", "\n"), ("e", "x\rz\r\rq"), ("f", "tab\there ü")]
    df = spark.createDataFrame(files, "path string, content string")
    got = {}
    for r in text.lines(df).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["value"]))
    assert got["a"] == [(1, "x"), (2, "y")]
    assert got["b"] == [(1, "x"), (2, "y")]
    assert "c" not in got
    assert got["d"] == [(1, "")]
    assert got["e"] == [(1, "x"), (2, "z"), (3, ""), (4, "q")]
    counts = {r["path"]: r["n_lines"] for r in text.whole_files(df).collect()}
    assert counts == {"a": 2, "b": 2, "c": 0, "d": 1, "e": 4, "f": 1}


def test_csv_rule(spark):
    # CSV lines made up for the test, most of them deliberately malformed.
    rows = [
        ("p", 1, "name,age"),
        ("p", 2, "a,1"),
        ("p", 3, "b,x"),
        ("p", 4, "c"),
        ("p", 5, "d,4,5"),
        ("p", 6, "e,"),
        ("p", 7, ""),
        ("p", 8, '"Smith, Jo",40'),
        ("p", 9, '"say ""hi""",+7'),
        ("p", 10, '"open,3'),
        ("p", 11, "f,2147483648"),
        ("p", 12, " g , 5"),
        ("p", 13, ",-0"),
        ("p", 14, "h,5\r"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    kept = {r["line_no"]: (r["name"], r["age"]) for r in people_csv.load(df).collect()}
    assert kept == {2: ("a", 1), 6: ("e", None), 8: ("Smith, Jo", 40), 9: ('say "hi"', 7), 13: (None, 0)}
    reasons = {r["line_no"]: r["reason"] for r in people_csv.rejects(df).collect()}
    assert reasons == {3: "age", 4: "fields", 5: "fields", 10: "fields", 11: "age", 12: "age", 14: "age"}
    only_names = people_csv.load(df).select("name").count()
    assert only_names == people_csv.load(df).count() == 5
