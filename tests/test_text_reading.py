"""Reading text files from disk in parts, and whole by pattern; contents are made up for the tests."""

import os
import random
import re

import pytest

from quarry.sources import headed_csv, text


def write(path, body):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(body)


@pytest.fixture()
def small_parts(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
def test_lines_are_whole_and_numbered_across_parts(spark, scratch, small_parts, ends):
    draw = random.Random(len(ends[0]))
    bodies = {}
    for name in ("a", "b", "c"):
        lines = ["".join(draw.choices("xyz \té漢", k=draw.choice([0, 1, 5, 40, 300]))) for _ in range(120)]
        bodies[name] = "".join(line + draw.choice(ends) for line in lines) + ("tail" if name == "b" else "")
        write(f"{scratch}/in/{name}.txt", bodies[name])
    write(f"{scratch}/in/empty.txt", "")
    found = text.read_lines(spark, f"{scratch}/in")
    assert found.rdd.getNumPartitions() > 20
    got = sorted((os.path.basename(row["path"])[0], row["line_no"], row["value"]) for row in found.collect())
    want = []
    for name, body in bodies.items():
        lines = re.split("\r\n|\r|\n", body)
        want += [(name, i + 1, line) for i, line in enumerate(lines if lines[-1] else lines[:-1])]
    assert got == want
    assert text.scan_lines(spark, f"{scratch}/in").count() == len(want)


def test_lines_that_end_at_line_feeds_only(spark, scratch, small_parts):
    write(f"{scratch}/one.txt", "a\r\nb\rc\n\nlast" * 40)
    got = [row["value"] for row in text.read_lines(spark, f"{scratch}/one.txt", text.LF).orderBy("line_no").collect()]
    assert got == ("a\r\nb\rc\n\nlast" * 40).split("\n")


def test_whole_files_by_pattern(spark, scratch):
    bodies = {"a.txt": "one\r\n", "b c%20.txt": "", "d +%2B.txt": "é", "x/a.txt": "two", "x/empty.txt": "", "y/deep/a.txt": "three", "y/_hidden": "no"}
    for name, body in bodies.items():
        write(f"{scratch}/in/{name}", body)

    def read(pattern):
        rows = text.read_whole_text_files(spark, f"{scratch}/in/{pattern}").collect()
        return sorted((re.sub(".*/in/", "", row["path"]), row["content"]) for row in rows)

    def those(*names):
        return [(name, bodies[name]) for name in sorted(names)]

    assert read("*") == those("a.txt", "b c%20.txt", "d +%2B.txt", "x/a.txt", "x/empty.txt")
    assert read("x") == read("x/*") == those("x/a.txt", "x/empty.txt")
    assert read("{x,x/*,*.txt}") == those("a.txt", "b c%20.txt", "d +%2B.txt", "x/a.txt", "x/empty.txt")
    assert read("*/*") == those("x/a.txt", "x/empty.txt", "y/deep/a.txt")
    assert read("a.txt") == those("a.txt")


def test_headed_csv_files_are_matched_by_column_name(spark, scratch):
    write(f"{scratch}/in/1.csv", 'Id,Alley,LotArea\n1,NA,8450\n2, Pave ,"1,200"\n')
    write(f"{scratch}/in/2.csv", 'LotArea,Id,Extra\n7,3,"say ""x"""\n,4,\n')
    write(f"{scratch}/in/3.csv", "Id,Alley,LotArea\n5,é,1.9\n")
    write(f"{scratch}/in/4.csv", "")
    table = headed_csv.read_csv_text(spark, f"{scratch}/in/*.csv")
    assert table.dtypes == [(name, "string") for name in ("Id", "Alley", "LotArea", "Extra")]
    assert sorted(map(tuple, table.collect())) == [
        ("1", "NA", "8450", None),
        ("2", " Pave ", "1,200", None),
        ("3", None, "7", 'say "x"'),
        ("4", None, None, None),
        ("5", "é", "1.9", None),
    ]
    assert table.count() == table.select("Extra").count() == 5
