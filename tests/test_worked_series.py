"""A small daily series worked by hand, and properties of the gold chain."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from viewpulse.operators import anomalies, churn, kpis, timeseries
from viewpulse.plans.ingest import parsed_rows

# January 2025; None means no row that day.
SERIES = {
    "aa": [100, 100, 100, 30, 100, 100, 100],
    "bb": [10, 10, None, None, 10, 10, None],
    "cc": [5, 0, 5, 5, None, None, None],
    "dd": [0, 0, 0, None, None, None, None],
    "ee": [9, 9, None, None, None, None, None],
}


def _daily(spark):
    rows = [(k, date(2025, 1, 1) + timedelta(days=i), v)
            for k, vs in SERIES.items() for i, v in enumerate(vs) if v is not None]
    return spark.createDataFrame(rows, "domain_code string, event_date date, count_views long")


def test_padding_labels_and_join_dates(spark):
    daily = _daily(spark)
    assert daily.count() == 20
    padded = timeseries.fill_gaps(daily)
    assert padded.count() == 22
    missing = sorted((r.domain_code, r.event_date.day) for r in padded.where("is_missing").collect())
    assert missing == [("bb", 3), ("bb", 4)]
    labelled = churn.label_churn(padded)
    got = {(r.domain_code, r.event_date.day): r.churn for r in labelled.collect()}
    assert len(got) == 12 and sum(got.values()) == 5
    assert [got[("aa", d)] for d in range(2, 7)] == [1, 1, 0, 0, 0]
    assert [got[("bb", d)] for d in range(2, 6)] == [1, 1, 0, 0]
    assert [got[("cc", d)] for d in range(2, 4)] == [0, 0]
    assert got[("dd", 2)] == 1
    retention = churn.churn_retention(labelled)
    assert {r.join_date for r in retention.collect()} == {date(2025, 1, 2)}
    gaps = timeseries.find_gaps(daily).collect()
    assert [(g.domain_code, g.event_date.day, g.gap_days) for g in gaps] == [("bb", 5, 3)]


def test_streaks_totals_and_concentration(spark):
    daily = _daily(spark)
    streaks = {(r.domain_code, r.event_date.day): r.streak_len for r in kpis.activity_streaks(daily).collect()}
    assert [streaks[("cc", d)] for d in range(1, 5)] == [1, 0, 2, 3]
    assert [streaks[("bb", d)] for d in (1, 2, 5, 6)] == [1, 2, 3, 4]
    exact = {(r.domain_code, r.event_date.day): r.streak_len
             for r in kpis.padded_streaks(timeseries.fill_gaps(daily)).collect()}
    assert [exact[("cc", d)] for d in range(1, 5)] == [1, 0, 1, 2]
    totals = {r.event_date.day: r.DAU_views for r in kpis.daily_views(daily).collect()}
    assert [totals[d] for d in range(1, 8)] == [124, 119, 105, 35, 110, 110, 100]
    weeks = {r.week_start.date(): r.WAU_views for r in kpis.weekly_views(daily).collect()}
    assert weeks == {date(2024, 12, 30): 493, date(2025, 1, 6): 210}
    hhi = {r.event_date.day: r.HHI for r in kpis.content_diversity(daily).collect()}
    assert math.isclose(hhi[4], 0.755102, abs_tol=1e-6) and hhi[7] == 1.0


def test_spike_needs_eleven_days(spark):
    def days(values):
        rows = [(date(2025, 1, 1) + timedelta(days=i), v) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "event_date date, DAU_views long")

    assert anomalies.spike_days(days([10] * 10 + [1000]), "DAU_views").count() == 1
    assert anomalies.spike_days(days([10] * 9 + [1000]), "DAU_views").count() == 0


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    daily = spark.read.parquet(f"{sf001}/daily_history.parquet")
    cols = ["domain_code", "event_date", "churn", "threshold"]
    base = sorted(tuple(r) for r in churn.label_churn(timeseries.fill_gaps(daily)).select(*cols).collect())
    shuffled = daily.repartition(13, F.rand(5))
    again = sorted(tuple(r) for r in churn.label_churn(timeseries.fill_gaps(shuffled)).select(*cols).collect())
    assert base == again
    # Padding keeps per-domain totals; a domain spanning n days has max(n - 2, 0) labels.
    spans = {r.domain_code: (r.end_date - r.start_date).days + 1 for r in timeseries.entity_span(daily).collect()}
    per = {r.domain_code: r["count"] for r in churn.label_churn(timeseries.fill_gaps(daily)).groupBy("domain_code").count().collect()}
    assert all(per.get(k, 0) == max(n - 2, 0) for k, n in spans.items())


def test_parsing_with_ansi_off(spark, sf001):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "false")
        off = parsed_rows(spark, sf001).groupBy().agg(F.count("count_views"), F.count("event_timestamp")).collect()
        spark.conf.set(key, "true")
        on = parsed_rows(spark, sf001).groupBy().agg(F.count("count_views"), F.count("event_timestamp")).collect()
    finally:
        spark.conf.set(key, before)
    assert off == on


def test_monthly_cohorts_match_brute_force(spark, sf001):
    from collections import defaultdict

    from viewpulse.operators import reports
    from viewpulse.plans.labelling import _retention

    rows = _retention(spark, sf001).collect()
    kept = defaultdict(set)
    members = defaultdict(set)
    for r in rows:
        cohort = r.join_date.replace(day=1)
        since = (r.event_date.year - cohort.year) * 12 + r.event_date.month - cohort.month
        members[cohort].add(r.domain_code)
        kept[(cohort, since)]  # every (cohort, period) with a row appears
        if r.churn == 0:
            kept[(cohort, since)].add(r.domain_code)
    want = {(c, s): (len(members[c]), len(v)) for (c, s), v in kept.items()}
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.retained)
           for r in reports.cohort_retention(_retention(spark, sf001), period="month").collect()}
    assert got == want
