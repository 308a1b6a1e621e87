import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import bloom
from quarry.plans import devices as dev


def test_sizing():
    assert bloom.optimal_size(3, 0.03) == (64, 5)
    assert bloom.optimal_size(100, 0.01) == (960, 7)
    with pytest.raises(ValueError):
        bloom.optimal_size(0, 0.01)


def test_known_positions(spark):
    # Positions of a 64-bit, 5-hash filter, as Spark's own BloomFilter sets them.
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "k string")
    got = {r["k"]: list(r["p"]) for r in df.select("k", bloom.bit_positions(F.col("k"), 64, 5).alias("p")).collect()}
    assert got["a"] == [17, 27, 55, 53, 29]
    assert got["b"] == [10, 16, 43, 57, 33]
    assert got["e"] == [20, 27, 52, 59, 43]
    one = spark.range(1).select(bloom.bit_positions(F.lit(1).cast("long"), 64, 5).alias("p")).first()["p"]
    assert list(one) == [33, 1, 27, 56, 42]


def test_mixed_filter_answers(spark):
    # Keys made up for the test.
    strings = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "k string")
    longs = spark.createDataFrame([(1,)], "k long")
    s = bloom.build(strings, "k", "string", num_bits=64, num_hashes=5)
    n = bloom.build(longs, "k", "long", num_bits=64, num_hashes=5)
    both = bloom.merge(s, n)
    both.key_type = "string"
    probes = spark.createDataFrame([("a",), ("d",), ("e",), (None,)], "k string")
    got = {r["k"]: r["might_contain"] for r in bloom.might_contain(both, probes, "k").collect()}
    assert got == {"a": True, "d": True, "e": False, None: False}
    assert bloom.bits_set(both) == 21


def test_no_false_negatives_and_rate(spark):
    items = spark.range(0, 20000).select((F.col("id") * 7919).alias("k"))
    bf = bloom.build(items, "k", "long", 0.01)
    found = bloom.might_contain(bf, items, "k").where(~F.col("might_contain")).count()
    assert found == 0
    others = spark.range(1, 20001).select((F.col("id") * 7919 + 1).alias("k"))
    n = others.count()
    fp = bloom.might_contain(bf, others, "k").where("might_contain").count()
    assert fp / n <= 0.01 + 3 * math.sqrt(0.01 / n) + 0.005


def test_filter_answers_do_not_depend_on_partitioning(spark):
    items = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    bf = bloom.build(items, "k", "string", 0.05)
    probes = spark.range(0, 3000).select(F.col("id").cast("string").alias("k"))
    a = sorted(map(tuple, bloom.might_contain(bf, probes, "k").collect()))
    b = sorted(map(tuple, bloom.might_contain(bf, probes.repartition(7), "k").collect()))
    assert a == b


def test_watchlist_filters(spark, odd, scratch):
    ids = dev.bloom_build_ids(spark, odd, out_dir=f"{scratch}/ids")
    n_ids = spark.read.parquet(f"{odd}/employees.parquet").select("id").distinct().count()
    m, k = bloom.optimal_size(n_ids, 0.01)
    rows = ids.collect()
    assert len(rows) == m // 64 and {r["word_index"] for r in rows} == set(range(m // 64))
    assert all(r["num_bits"] == m and r["num_hashes"] == k for r in rows)
    probe = dev.bloom_probe_features(spark, odd)
    keys = dev._keys(spark, odd).select("imei")
    misses = probe.join(keys, "imei", "left_semi").where(~F.col("might_contain")).count()
    assert misses == 0
    assert probe.count() == dev._pairs(spark, odd).count()
    audit = dev.bloom_audit(spark, odd).first()
    assert audit["items"] == keys.count()
    assert audit["bits_set"] <= audit["num_hashes"] * audit["items"]
    merged = dev.bloom_merge(spark, odd)
    assert merged.where(F.col("bits_set") != F.bit_count("word")).count() == 0


def test_inline_and_join_probes_agree(spark, monkeypatch):
    items = spark.range(0, 3000).select((F.col("id") * 31).cast("string").alias("k"))
    probes = spark.range(0, 9000).select(F.col("id").cast("string").alias("k")).union(
        spark.createDataFrame([(None,)], "k string")
    )
    bf = bloom.build(items, "k", "string", 0.05)
    inline = sorted(map(tuple, bloom.might_contain(bf, probes, "k").collect()), key=str)
    monkeypatch.setattr(bloom, "INLINE_LIMIT_BITS", 0)
    joined = sorted(map(tuple, bloom.might_contain(bf, probes, "k").collect()), key=str)
    assert inline == joined
    assert all(ok for k, ok in inline if k is not None and int(k) % 31 == 0 and int(k) < 93000)


def test_audit_bound_and_merge_law(spark, sf001):
    audit = dev.bloom_audit(spark, sf001).first()
    p, n = 0.01, audit["probes"]
    assert audit["fp_rate"] <= p + 3 * math.sqrt(p / n) + 0.005
    assert audit["fill_ratio"] == audit["bits_set"] / audit["num_bits"]
    keys = dev._keys(spark, sf001)
    ids = dev._employee_ids(spark, sf001)
    total = bloom.count_items(keys, "imei", "string") + bloom.count_items(ids, "id", "long")
    m, k = bloom.optimal_size(total, p)
    a = bloom.build(keys, "imei", "string", num_bits=m, num_hashes=k)
    b = bloom.build(ids, "id", "long", num_bits=m, num_hashes=k)
    wa = {r["word_index"]: r["word"] for r in a.words.collect()}
    wb = {r["word_index"]: r["word"] for r in b.words.collect()}
    merged = {r["word_index"]: (r["word"], r["bits_set"]) for r in dev.bloom_merge(spark, sf001).collect()}
    assert set(merged) == set(range(m // 64))
    assert all(merged[i][0] == (wa[i] | wb[i]) for i in merged)
    assert sum(bs for _, bs in merged.values()) <= bloom.bits_set(a) + bloom.bits_set(b)
