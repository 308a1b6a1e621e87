"""Record files through the data source: streaming reads, committed writes, round trips."""

import os
from collections import Counter
from math import inf, nan

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from quarry.functions import example_proto as ex
from quarry.plans import records
from quarry.sources import record_source
from quarry.sources import tfrecord as tfr

COLUMNS = records.EXAMPLE_COLUMNS


def test_rows_come_back_unchanged(spark, scratch):
    # Rows made up for the test: NULL and empty values, limits, text beyond ASCII.
    rows = [
        ("d1", 1, 0.5, [1.0, nan, inf, -inf], ["a", "", "é漢"], [2**63 - 1, -(2**63), 0]),
        ("", 0, None, [], [], []),
        (None, None, nan, None, None, None),
        ("d1", -5, inf, [0.1], ["x" * 5000], [1]),
    ] * 50
    table = spark.createDataFrame(rows, COLUMNS)
    for parts in (1, 7):
        record_source.write_records(tfr.encode_rows(table.repartition(parts)), f"{scratch}/{parts}")
        assert len(os.listdir(f"{scratch}/{parts}")) == parts
        found = record_source.scan_records(spark, f"{scratch}/{parts}", COLUMNS)
        assert {row["status"] for row in found.select("status").distinct().collect()} == {"good"}
        got = [tuple(row) for row in found.select(*records.EXAMPLE_NAMES).collect()]
        assert Counter(map(repr, got)) == Counter(repr(tuple(row)) for row in table.collect())


def test_failed_and_repeated_tasks_leave_no_file(spark, scratch):
    once = f"{scratch}/once"
    os.makedirs(once)

    def fail(batches):
        for batch in batches:
            yield batch
        raise ValueError("made to fail after its rows were written")

    payloads = spark.range(100).selectExpr("cast(id as string) as payload").selectExpr("cast(payload as binary) as payload")
    with pytest.raises(Exception, match="made to fail"):
        record_source.write_records(payloads.mapInArrow(fail, "payload binary"), once)
    assert os.listdir(once) == []
    writer = record_source.RecordWriter(f"{scratch}/twice")
    batch = tfr.pa.RecordBatch.from_pydict({"payload": tfr.pa.array([b"x"], tfr.pa.binary())})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch])), None])
    assert len(os.listdir(f"{scratch}/twice")) == 1
    assert record_source.scan_records(spark, f"{scratch}/twice").where("status = 'good'").count() == 1


def test_damaged_files_are_read_as_from_a_table(spark, scratch):
    good = ex.encode_example({"label": (ex.INT64_LIST, [7]), "tags": (ex.BYTES_LIST, [b"\xff"])})
    whole = tfr.encode_file([good, b"\x0bnot an example", good])
    flipped = bytearray(whole)
    flipped[20] ^= 1
    bodies = {"a": whole, "b": bytes(flipped), "c": whole[:-3], "d": b"", "e": whole + b"rest", "f": b"x" * 40}
    os.makedirs(f"{scratch}/in/deep/_hidden")
    for name, body in bodies.items():
        with open(f"{scratch}/in/{'deep/' if name > 'c' else ''}{name}.tfrecord", "wb") as file:
            file.write(body)
    open(f"{scratch}/in/deep/_hidden/x", "w").write("no record")
    files = tfr.read_record_files(spark, f"{scratch}/in", "*.tfrecord")

    def key(row):
        return os.path.basename(row["path"]), row["record_no"], row["status"]

    frames = record_source.scan_records(spark, f"{scratch}/in").collect()
    empty = [("d.tfrecord", 0, "end")]
    assert sorted(set(map(key, frames))) == sorted(set([*map(key, tfr.split_frames(files).collect()), *empty]))
    typed = record_source.scan_records(spark, f"{scratch}/in", "label bigint, tags array<string>").collect()
    assert Counter(row["status"] for row in typed) == {"good": 6, "not_an_example": 4, "bad_checksum": 1, "bad_tail": 3}
    assert {(row["label"], tuple(row["tags"])) for row in typed if row["status"] == "good"} == {(7, ("\ufffd",))}


def test_large_frames_pass_in_pieces():
    """Rows are handed on long before a file ends."""
    payload = b"z" * (8 << 20)
    frame = tfr.encode_frame(payload)

    class Endless:
        """A file of many equal frames that never exists as a whole."""

        def __init__(self):
            self.at = 0

        def read(self, n):
            start = self.at % len(frame)
            self.at += n
            return frame[start : start + n]

    file = Endless()
    batches = tfr.walk(tfr._FrameBuffer(), "big", file, len(frame) * 1000)
    first = next(batches)
    assert first.num_rows == 8 and file.at == 8 * len(frame)
    assert first.column("status").to_pylist() == ["good"] * 8


def test_plain_decoder_agrees():
    example = {"a": (ex.BYTES_LIST, [b"x", b""]), "b": (ex.FLOAT_LIST, [0.5]), "c": (ex.INT64_LIST, [-1, 2**62]), "é": (ex.INT64_LIST, [])}
    payload = ex.encode_example(example)
    assert ex.decode_example(payload) == ex.decode_plain(payload) == example
    for bad in (payload[:-1], b"\x0b", b"\xff" * 12):
        for decode in (ex.decode_example, ex.decode_plain):
            with pytest.raises(ex.DecodeError):
                decode(bad)


def test_round_trip_query(spark, odd, scratch):
    first = records.tfrecord_examples(spark, odd).select(*records.EXAMPLE_NAMES).collect()
    again = records.tfrecord_round_trip(spark, odd, f"{scratch}/trip").collect()
    assert Counter(map(repr, first)) == Counter(map(repr, again)) and first


def test_rows_are_handed_on_before_many_records_are_decoded(spark, monkeypatch):
    decoded, decode = [], ex.decode_example
    monkeypatch.setattr(ex, "decode_example", lambda payload: decoded.append(1) or decode(payload))
    content = tfr.encode_file([ex.encode_example({"label": (ex.INT64_LIST, [i])}) for i in range(5000)])
    files = pa.RecordBatch.from_pydict({"path": ["a"], "content": [content]})
    schema = T.StructType.fromDDL(tfr.typed_schema("label bigint"))
    rows = tfr.typed(tfr._split_batches(iter([files])), schema)
    labels = next(rows).column("label").to_pylist()
    assert len(decoded) == len(labels) <= 1000
    for batch in rows:
        labels += batch.column("label").to_pylist()
    assert labels == list(range(5000))
