"""Randomized checks of the parsing rules against plain-Python versions.

Every input here is generated (made up for the test), with tabs, carriage
returns, quotes, commas and non-ASCII text mixed in on purpose.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.operators import bloom
from quarry.sources import people_csv, text

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

pieces = st.sampled_from(["a", "b", "Ω", "\t", "\r", "\n", " ", '"', ",", "7", "-", ".", "+", "é", " "])
texts = st.lists(pieces, max_size=14).map("".join)


def tsv_rule(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    line = line.rstrip("\t")
    fields = line.split("\t")
    return len(fields), (fields[0], fields[1]) if len(fields) == 2 else (None, None)


def lines_rule(content: str):
    parts = re.split(r"\r\n|\r|\n", content)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=80))
def test_line_split_matches_python(spark, contents):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents)], "path string, content string")
    got = {}
    for r in text.lines(df).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["value"]))
    for i, c in enumerate(contents):
        expected = [(n + 1, v) for n, v in enumerate(lines_rule(c))]
        assert sorted(got.get(str(i), [])) == expected
    counts = {r["path"]: r["n_lines"] for r in text.whole_files(df).collect()}
    assert counts == {str(i): len(lines_rule(c)) for i, c in enumerate(contents)}


def csv_fields(line: str):
    """Split at commas outside quotes; None when a quoted field is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if j < n and line[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def csv_rule(line: str):
    fields = csv_fields(line)
    if fields is None or len(fields) != 2:
        return ("reject", "fields")
    name, age = fields
    if age == "":
        return ("keep", name or None, None)
    if re.fullmatch(r"[+-]?[0-9]+", age) and -(2**31) <= int(age) < 2**31:
        return ("keep", name or None, int(age))
    return ("reject", "age")


@SETTINGS
@given(st.lists(texts.filter(lambda s: s != ""), min_size=1, max_size=150))
def test_csv_rule_matches_python(spark, lines):
    rows = [("p", 1, "name,age")] + [("p", i + 2, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: ("keep", r["name"], r["age"]) for r in people_csv.load(df).collect()}
    got.update({r["line_no"]: ("reject", r["reason"]) for r in people_csv.rejects(df).collect()})
    assert got == {i + 2: csv_rule(s) for i, s in enumerate(lines)}


def cast_rule(s):
    if s is None:
        return None
    t = s.strip()
    m = re.fullmatch(r"([+-]?)([0-9]*)\.[0-9]*", t)
    if m:
        t = m.group(1) + "0" + m.group(2)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


numbers = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.tuples(st.sampled_from(["", "+", "-", " ", "\t"]), st.text("0123456789.", max_size=6), st.sampled_from(["", " ", "x", "e3"])).map("".join),
)


@SETTINGS
@given(st.sets(st.text(min_size=0, max_size=8), min_size=1, max_size=300), st.sampled_from([0.01, 0.05, 0.2]))
def test_bloom_has_no_false_negatives(spark, keys, fpp):
    df = spark.createDataFrame([(k,) for k in sorted(keys)], "k string")
    bf = bloom.build(df, "k", "string", fpp)
    assert bloom.might_contain(bf, df, "k").where(~F.col("might_contain")).count() == 0
    m, k = bloom.optimal_size(len(keys), fpp)
    assert (bf.num_bits, bf.num_hashes) == (m, k) and bloom.bits_set(bf) <= k * len(keys)
    assert m >= -len(keys) * math.log(fpp) / math.log(2) ** 2 - 1


@SETTINGS
@given(
    st.lists(st.lists(st.binary(max_size=40), max_size=6), min_size=1, max_size=12),
    st.lists(st.floats(0, 1), min_size=12, max_size=12),
)
def test_record_framing_recovers_whole_frames(spark, files, cuts):
    from quarry.plans import records
    from quarry.sources import tfrecord as tfr

    # Record files made up for the test, each cut at a random length.
    rows, expected = [], {}
    for i, payloads in enumerate(files):
        whole = tfr.encode_file(payloads)
        cut = int(len(whole) * cuts[i])
        content = whole[:cut]
        ends, pos = [], 0
        for p in payloads:
            pos += 16 + len(p)
            ends.append(pos)
        complete = [p for p, end in zip(payloads, ends) if end <= cut]
        truncated = cut not in [0] + ends
        rows.append((f"f{i}", bytearray(content)))
        expected[f"f{i}"] = (complete, truncated, len(content))
    frames = tfr.split_frames(spark.createDataFrame(rows, "path string, content binary")).cache()
    health = {r["path"]: (r["good"], r["bad_checksum"], r["truncated"], r["bytes"]) for r in records.file_health(frames).collect()}
    good = {}
    for r in records.good_frames(frames).orderBy("path", "record_no").collect():
        good.setdefault(r["path"], []).append(bytes(r["payload"]))
    for path, (complete, truncated, size) in expected.items():
        assert health[path] == (len(complete), 0, truncated, size)
        assert good.get(path, []) == complete
    frames.unpersist()
