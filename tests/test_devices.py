import pytest

from quarry.plans import devices as dev
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (dev.feature_line_rejects, dev.FEATURE_LINE_REJECTS_DUCKDB),
        (dev.feature_value_counts, dev.FEATURE_VALUE_COUNTS_DUCKDB),
        (dev.device_feature_counts, dev.DEVICE_FEATURE_COUNTS_DUCKDB),
        (dev.top_devices, dev.TOP_DEVICES_DUCKDB),
        (dev.watchlist_exact_hits, dev.WATCHLIST_EXACT_HITS_DUCKDB),
        (dev.watchlist_prefilter, dev.WATCHLIST_PREFILTER_DUCKDB),
    ],
)
def test_device_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql), ordered=job is dev.top_devices)


def test_ingest_profile(spark, odd, scratch):
    got = dev.feature_ingest_profile(spark, odd, f"{scratch}/ingest")
    assert_same_rows(got, duck(odd, dev.FEATURE_INGEST_PROFILE_DUCKDB))
    pairs, rejected = (spark.read.parquet(f"{scratch}/ingest/{name}") for name in ("pairs", "quarantine"))
    assert pairs.columns == ["file_name", "line_no", "imei", "feature"] and pairs.count() == got.first()["pairs"]
    assert rejected.columns == ["file_name", "line_no", "line"] and rejected.count() == got.first()["rejected"]


def test_screen_report(spark, odd):
    report = dev.watchlist_screen_report(spark, odd).first()
    hits = duck(odd, dev.WATCHLIST_PREFILTER_DUCKDB)
    assert report["hit_pairs"] == len(hits) and report["hit_imeis"] == hits["imei"].nunique()
    assert report["passed_pairs"] >= report["hit_pairs"] and report["passed_imeis"] >= report["hit_imeis"]


def test_screen_paths_agree(spark, odd, monkeypatch):
    from quarry.operators import bloom

    pairs, keys = dev._pairs(spark, odd), dev._keys(spark, odd)
    inline = dev.screen(pairs, keys)
    expected = duck(odd, dev.WATCHLIST_PREFILTER_DUCKDB)
    assert_same_rows(inline.hits, expected)
    monkeypatch.setattr(bloom, "INLINE_LIMIT_BITS", 0)
    joined = dev.screen(pairs, keys)
    assert_same_rows(joined.hits, expected)
    assert (inline.passed, inline.candidates.count()) == (joined.passed, joined.candidates.count())
