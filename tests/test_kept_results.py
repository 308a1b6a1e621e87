"""What jobs leave behind for later runs, and device profiles from one large file."""

import glob
import os
import random

from pyspark.sql import functions as F

from quarry import workspace
from quarry.plans import devices
from quarry.sources import sinks


def test_texts_that_look_like_null_come_back(spark, scratch):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "N"), (6, "\\Nx"), (7, '"\\N"')]
    table = spark.createDataFrame(rows, "id int, text string")
    for _ in range(2):
        sinks.append_csv(table, f"{scratch}/csv")
    assert sorted(map(tuple, sinks.read_csv(spark, f"{scratch}/csv", "id int, text string").collect())) == sorted(rows * 2)


def test_device_profiles_of_one_file_read_in_parts(spark, scratch):
    draw = random.Random(2)
    # Lines made up for the test: one device has most of them, some are malformed.
    devices_seen = ["hot"] * 30 + ["", "é1", " é1", "b", "B"]
    lines = [f"{draw.choice(devices_seen)}\t{draw.choice(['f', 'F', 'g ', '漢', 'a' * 50])}{draw.randint(0, 9)}" for _ in range(3000)]
    lines += ["one", "a\tb\tc", "b\tz\t\t", "\t", "b\t"]
    draw.shuffle(lines)
    lines.insert(0, "")
    with open(f"{scratch}/features.tsv", "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + draw.choice(["\n", "\r\n", "\r"]) for line in lines))
    wanted: dict[str, set] = {}
    for line in lines:
        fields = line.rstrip("\t").split("\t")
        if len(fields) == 2:
            wanted.setdefault(fields[0], set()).add(fields[1])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = devices.device_profiles(spark, f"{scratch}/features.tsv", f"{scratch}/out")
        assert {row["imei"]: row["features"] for row in found.collect()} == {k: sorted(v) for k, v in wanted.items()}
        rejected = [row["line"] for row in spark.read.parquet(f"{scratch}/out/quarantine").collect()]
        assert sorted(rejected) == sorted(line for line in lines if len(line.rstrip("\t").split("\t")) != 2)
        parts = spark.read.text(f"{scratch}/features.tsv").select(F.spark_partition_id().alias("task")).distinct().count()
        assert parts > 5 and os.path.getsize(f"{scratch}/features.tsv") > 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
