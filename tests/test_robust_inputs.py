"""Long values, failure rules and round trips on rows made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from quarry import workspace
from quarry.functions.crc32c import crc32c, crc32c_many
from quarry.functions.stats import chi2_sf
from quarry.plans import salaries
from quarry.sources import people_csv, sinks, tfrecord


def test_quoted_fields_of_any_length(spark):
    rows = [("f", 2, '"' + "a," * 500_000 + '",5'), ("f", 3, '"' + '""' * 100_000 + '",7'), ("f", 4, '"open,3')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    kept = people_csv.load(lines).select("line_no", F.length("name"), "age").collect()
    assert sorted(map(tuple, kept)) == [(2, 1_000_000, 5), (3, 100_000, 7)]


def test_csv_round_trip(spark, scratch):
    texts = ["", None, "a\nb", ' "quoted", ', 'a\\"b', "é,"]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    sinks.append_csv(table, f"{scratch}/csv")
    assert sorted(sinks.read_csv(spark, f"{scratch}/csv", "n int, text string").collect()) == table.collect()


def test_reports_of_two_runs_share_a_folder(spark, odd):
    def files():
        folder = workspace.kept_dir(spark, "salary_gender_report", None)
        return len(sinks.data_files(spark, folder))

    salaries.salary_gender_report(spark, odd)
    before = files()
    salaries.salary_gender_report(spark, odd)
    assert files() == 2 * before or files() == before + 1


def test_checksums_of_long_payloads():
    long = [bytes(i * 7 % 251 for i in range(n)) for n in (8193, 10_240, 20_001)]
    assert crc32c_many([*long, b"123456789", b""]).tolist() == [*map(crc32c, long), 0xE3069283, 0]
    assert len(crc32c_many([bytes(32 << 20)])) == 1


def test_frames_are_handed_on_by_size(monkeypatch):
    monkeypatch.setattr(tfrecord, "_FLUSH_BYTES", 1000)
    buffer = tfrecord._FrameBuffer()
    buffer.frame("f", 0, b"x" * 999, 0)
    assert not buffer.full
    buffer.frame("f", 1, b"x", 0)
    assert buffer.full


def test_chi_square_tail_at_many_degrees_of_freedom():
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-12)
    # The median of the distribution is close to dof * (1 - 2 / (9 * dof)) ** 3.
    assert chi2_sf(1e8 * (1 - 2 / 9e8) ** 3, 10**8) == pytest.approx(0.5, abs=1e-6)
