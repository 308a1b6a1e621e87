"""Reading real files from a folder: whole text files and record files."""

import os

from quarry.functions import example_proto as ex
from quarry.plans import records
from quarry.sources import text
from quarry.sources import tfrecord as tfr


def test_whole_text_files_from_folder(spark, scratch):
    # File contents made up for the test, an empty file among them.
    contents = {"a.log": "one\r\ntwo\n", "b.log": "x\ry", "c.log": "tail without newline ü", "d.log": ""}
    for name, body in contents.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    files = text.read_whole_text_files(spark, scratch)
    got = {os.path.basename(r["path"]): r["content"] for r in files.collect()}
    assert got == contents
    lines = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in text.lines(files).collect()}
    assert lines[("a.log", 2)] == "two" and lines[("b.log", 2)] == "y" and len(lines) == 5
    paths = {r["path"] for r in files.collect()}
    assert len(paths) == 4 and len({p[: p.rindex("/")] for p in paths}) == 1


def test_record_files_from_folder(spark, scratch):
    good = ex.encode_example({"label": (ex.INT64_LIST, [1]), "tags": (ex.BYTES_LIST, [b"t"])})
    with open(os.path.join(scratch, "part-0.tfrecord"), "wb") as fh:
        fh.write(tfr.encode_file([good, good]))
    with open(os.path.join(scratch, "part-1.tfrecord"), "wb") as fh:
        fh.write(tfr.encode_file([good])[:-2])
    files = tfr.read_record_files(spark, scratch, "*.tfrecord")
    health = {os.path.basename(r["path"]): (r["good"], r["truncated"]) for r in records.file_health(tfr.split_frames(files)).collect()}
    assert health == {"part-0.tfrecord": (2, False), "part-1.tfrecord": (0, True)}


def test_text_files_arriving_as_a_stream(spark, scratch):
    from quarry.streaming import files, runner

    landing, table, ck = (os.path.join(scratch, n) for n in ("landing", "table", "ck"))
    os.makedirs(landing)
    # File contents made up for the test, arriving in two waves.
    waves = [{"a.txt": "x\ny\n", "b.txt": ""}, {"c.txt": "p\r\nq"}]
    for wave in waves:
        for name, body in wave.items():
            with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
                fh.write(body)
        files.text_lines(files.read_text_stream(spark, landing), table, ck)
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in runner.read_file_sink(spark, table).collect())
    assert got == [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("c.txt", 1, "p"), ("c.txt", 2, "q")]


def test_people_csv_from_folder(spark, scratch):
    from quarry.sources import people_csv

    # CSV files made up for the test; the second header is spelled differently.
    files = {"p1.csv": "name,age\na,1\nb,x\n", "p2.csv": "Name,Age\r\n\"c, d\",3\r\n\r\ne,\r\n"}
    for name, body in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    lines = people_csv.read_csv_lines(spark, scratch)
    kept = sorted((os.path.basename(r["file_name"]), r["line_no"], r["name"], r["age"]) for r in people_csv.load(lines).collect())
    assert kept == [("p1.csv", 2, "a", 1), ("p2.csv", 2, "c, d", 3), ("p2.csv", 4, "e", None)]
    rejects = [(os.path.basename(r["file_name"]), r["line_no"], r["reason"]) for r in people_csv.rejects(lines).collect()]
    assert rejects == [("p1.csv", 3, "age")]
