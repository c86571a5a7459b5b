"""Feature jobs: calendar parts, dictionary, folds, class balance."""

from __future__ import annotations

from collections import Counter
from datetime import date

from tests.compare import assert_same
from viewpulse.operators import features
from viewpulse.plans import modelling as mo

def test_calendar_and_dictionary(spark, sf001):
    assert_same(mo.calendar_features(spark, sf001), mo.CALENDAR_FEATURES_SQL, sf001)
    assert_same(mo.domain_code_dictionary(spark, sf001), mo.DOMAIN_CODE_DICTIONARY_SQL, sf001)
    assert_same(mo.model_features(spark, sf001), mo.MODEL_FEATURES_SQL, sf001)
    assert_same(mo.class_balance(spark, sf001), mo.CLASS_BALANCE_SQL, sf001)


def test_dictionary_orders_by_code_point(spark):
    # Made-up codes that differ in case, accents and shared prefixes.
    codes = ["b", "a", "B", "ab", "é", "abcdefgh1", "abcdefgh0", "a b", "Z", "aaaaaaaaaaaaa"]
    df = spark.createDataFrame([(c,) for c in codes], "domain_code string")
    got = {r.domain_code_original: r.code for r in features.code_dictionary(df, buckets=3).collect()}
    want = {c: i for i, c in enumerate(sorted(set(codes), key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_folds_keep_class_ratio_and_repeat(spark, sf001):
    folds = mo.stratified_folds(spark, sf001)
    rows = folds.collect()
    per = Counter((r.churn, r.fold) for r in rows)
    for cls in (0, 1):
        sizes = [per[(cls, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {(r.domain_code, r.event_date): r.fold for r in
             features.stratified_folds(folds.drop("fold").repartition(3), k=5, seed=42).collect()}
    assert again == {(r.domain_code, r.event_date): r.fold for r in rows}


def test_calendar_parts_of_bad_dates(spark):
    df = spark.createDataFrame([("x", "2025-01-04"), ("y", "not a date"), ("z", None)], "k string, d string")
    out = {r.k: r for r in features.calendar_features(df, ["d"]).collect()}
    assert out["x"].d_dayofweek == 5 and out["x"].d_is_weekend == 1 and out["x"].d_quarter == 1
    assert all(out["y"][f"d_{p}"] is None for p in features.CALENDAR_PARTS)
    assert date(2025, 1, 4).weekday() == 5
