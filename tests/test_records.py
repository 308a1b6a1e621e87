import base64
import json
import struct

import pytest
from pyspark.sql import functions as F

from quarry.functions import example_proto as ex
from quarry.functions.crc32c import crc32c, mask
from quarry.plans import records
from quarry.sources import tfrecord as tfr

BL, FL, IL = ex.BYTES_LIST, ex.FLOAT_LIST, ex.INT64_LIST


def test_hand_encoded_example():
    payload = bytes.fromhex("0a0c0a0a0a016b12051a030a0107")
    assert ex.decode_example(payload) == {"k": (IL, [7])}
    assert ex.encode_example({"k": (IL, [7])}) == payload


def test_round_trip_and_invalid():
    feats = {"b": (BL, [b"x", b"\xff"]), "f": (FL, [0.5, -2.0]), "i": (IL, [-3, 2**40]), "e": (FL, [])}
    assert ex.decode_example(ex.encode_example(feats)) == feats
    with pytest.raises(ex.DecodeError):
        ex.decode_example(b"\x0a\x05\x01")
    with pytest.raises(ex.DecodeError):
        ex.decode_example(b"\x0f")


def _files(spark):
    # Record files made up for the test, with a corrupted checksum, a payload that
    # is not an Example, a truncated tail and an empty file.
    good = ex.encode_example({"device_id": (BL, [b"dev-1"]), "label": (IL, [1]), "score": (FL, [0.25]),
                              "embedding": (FL, [1.0, 2.5]), "tags": (BL, []), "counts": (IL, [-4, 5])})
    other = ex.encode_example({"device_id": (IL, [9]), "label": (IL, [])})
    bad_frame = bytearray(tfr.encode_frame(good))
    bad_frame[-1] ^= 0xFF  # payload check no longer matches
    not_example = tfr.encode_frame(b"\x0a\x05\x01")
    truncated = tfr.encode_frame(good)[:-3]
    rows = [
        ("a", tfr.encode_file([good, other]) + bytes(bad_frame) + not_example + tfr.encode_frame(good)),
        ("b", tfr.encode_frame(good) + truncated),
        ("c", b""),
        ("d", b"\x01\x02"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_frames_and_health(spark):
    frames = tfr.split_frames(_files(spark)).cache()
    health = {r["path"]: r.asDict() for r in records.file_health(frames).collect()}
    assert health["a"] == {"path": "a", "bytes": health["a"]["bytes"], "good": 4, "bad_checksum": 1, "truncated": False}
    assert health["b"]["good"] == 1 and health["b"]["truncated"] is True
    assert health["c"] == {"path": "c", "bytes": 0, "good": 0, "bad_checksum": 0, "truncated": False}
    assert health["d"]["good"] == 0 and health["d"]["truncated"] is True
    good = sorted((r["path"], r["record_no"]) for r in records.good_frames(frames).collect())
    assert good == [("a", 0), ("a", 1), ("a", 3), ("a", 4), ("b", 0)]
    quarantine = sorted((r["path"], r["record_no"], r["status"]) for r in records.frame_quarantine(frames).collect())
    assert quarantine == [("a", 2, "bad_checksum"), ("b", 1, "bad_tail"), ("d", 0, "bad_tail")]


def test_typed_examples_and_dump(spark, scratch):
    frames = tfr.split_frames(_files(spark))
    decoded = records.decode_frames(frames, f"{scratch}/ex")
    typed = {(r["path"], r["record_no"]): r.asDict() for r in records.typed_examples(decoded).collect()}
    first = typed[("a", 0)]
    assert first["device_id"] == "dev-1" and first["label"] == 1 and first["score"] == 0.25
    assert first["embedding"] == [1.0, 2.5] and first["tags"] == [] and first["counts"] == [-4, 5]
    second = typed[("a", 1)]
    assert second["device_id"] is None and second["label"] is None and second["embedding"] is None
    assert ("a", 3) not in typed
    quarantined = spark.read.parquet(f"{scratch}/ex_quarantine").collect()
    assert [(r["path"], r["record_no"]) for r in quarantined] == [("a", 3)]
    dump = decoded.where("error IS NULL").select("path", "record_no", tfr.features_json(F.col("features")).alias("t"))
    text = {(r["path"], r["record_no"]): json.loads(r["t"]) for r in dump.collect()}
    assert list(text[("a", 0)]) == sorted(text[("a", 0)])
    assert text[("a", 0)]["device_id"] == {"bytes_list": [base64.b64encode(b"dev-1").decode()]}
    assert text[("a", 0)]["tags"] == {"bytes_list": []}
    assert text[("a", 1)] == {"device_id": {"int64_list": [9]}, "label": {"int64_list": []}}


def test_masked_check_of_header():
    header = struct.pack("<Q", 14)
    assert tfr.encode_frame(b"x" * 14)[8:12] == struct.pack("<I", mask(crc32c(header)))


def test_real_tables(spark, sf001, scratch):
    health = records.tfrecord_file_health(spark, sf001, f"{scratch}/h")
    examples = records.tfrecord_examples(spark, sf001, f"{scratch}/e")
    frames = records.tfrecord_frames(spark, sf001, f"{scratch}/f")
    total_good = health.agg(F.sum("good")).first()[0]
    assert frames.count() == total_good
    assert examples.count() <= total_good
    assert examples.select("path", "record_no").distinct().count() == examples.count()
    dump = records.tfrecord_feature_dump(spark, sf001, f"{scratch}/d")
    assert dump.count() == examples.count()
