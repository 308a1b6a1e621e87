"""Outlying payments, features that mark listed devices, and ranking quality of scores."""

from math import inf, nan

import pytest

from quarry.plans import devices, records, salaries
from tests.oracle import assert_same_rows, duck


def test_outliers_and_signals_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same_rows(salaries.salary_outliers(spark, folder), duck(folder, salaries.SALARY_OUTLIERS_DUCKDB))
        found = devices.watchlist_feature_signals(spark, folder)
        assert_same_rows(found, duck(folder, devices.WATCHLIST_FEATURE_SIGNALS_DUCKDB))


def plain_auc(rows):
    used = [(label, score) for label, score in rows if label in (0, 1) and score is not None and score == score]
    high, low = ([s for label, s in used if label == wanted] for wanted in (1, 0))
    won = sum((p > n) + (p == n) / 2 for p in high for n in low)
    return len(used), len(rows) - len(used), len(high), won / (len(high) * len(low)) if high and low else None


@pytest.mark.parametrize("labels", [(0, 1), (1,), (2, None)])
def test_auc_matches_counting_all_pairs(spark, labels):
    scores = [0.0, -0.0, 0.5, 0.25, -3.0, inf, -inf, nan, None, 0.5, 1e-30]
    rows = [(labels[i % 7 % len(labels)], scores[i * i % 11]) for i in range(200)] + [(5, 0.1), (None, 0.1)]
    found = tuple(records.score_auc(spark.createDataFrame(rows, "label bigint, score float").repartition(4)).first())
    want = plain_auc(rows)
    assert found[:3] == want[:3] and found[3] == (None if want[3] is None else pytest.approx(want[3]))


def test_auc_of_stored_records(spark, sf0001):
    rows = [(r["label"], r["score"]) for r in records.tfrecord_examples(spark, sf0001).collect()]
    assert tuple(records.record_score_auc(spark, sf0001).first()) == pytest.approx(plain_auc(rows))
