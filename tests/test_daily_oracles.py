"""Daily-table jobs against their SQL statements, on sf0.01 and the odd set."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from viewpulse.plans import exploration as ex
from viewpulse.plans import labelling as lb
from viewpulse.plans import modelling as ml

CASES = [
    (ex.daily_views, ex.DAILY_VIEWS_SQL),
    (ex.weekly_views, ex.WEEKLY_VIEWS_SQL),
    (ex.monthly_views, ex.MONTHLY_VIEWS_SQL),
    (ex.zero_view_days, ex.ZERO_VIEW_DAYS_SQL),
    (ex.missing_days, ex.MISSING_DAYS_SQL),
    (ex.spike_days, ex.SPIKE_DAYS_SQL),
    (ex.weekday_seasonality, ex.WEEKDAY_SEASONALITY_SQL),
    (ex.domain_zero_view_days, ex.DOMAIN_ZERO_VIEW_DAYS_SQL),
    (ex.domain_missing_days, ex.DOMAIN_MISSING_DAYS_SQL),
    (ex.domain_spike_days, ex.DOMAIN_SPIKE_DAYS_SQL),
    (ex.domain_weekday_seasonality, ex.DOMAIN_WEEKDAY_SEASONALITY_SQL),
    (ex.data_quirks_report, ex.DATA_QUIRKS_REPORT_SQL),
    (ex.daily_share, ex.DAILY_SHARE_SQL),
    (ex.content_diversity, ex.CONTENT_DIVERSITY_SQL),
    (ex.views_by_weekday, ex.VIEWS_BY_WEEKDAY_SQL),
    (ex.activity_streaks, ex.ACTIVITY_STREAKS_SQL),
    (ex.activity_streaks_padded, ex.ACTIVITY_STREAKS_PADDED_SQL),
    (ex.streak_stats, ex.STREAK_STATS_SQL),
    (ex.engagement_kpis, ex.ENGAGEMENT_KPIS_SQL),
    (ex.domain_trend, ex.DOMAIN_TREND_SQL),
    (ex.daily_key_check, ex.DAILY_KEY_CHECK_SQL),
    (lb.domain_span, lb.DOMAIN_SPAN_SQL),
    (lb.find_gaps, lb.FIND_GAPS_SQL),
    (lb.date_spine, lb.DATE_SPINE_SQL),
    (lb.fill_gaps, lb.FILL_GAPS_SQL),
    (lb.missing_dates_summary, lb.MISSING_DATES_SUMMARY_SQL),
    (lb.domain_churn_history, lb.DOMAIN_CHURN_HISTORY_SQL),
    (lb.monthly_domain_movement, lb.MONTHLY_DOMAIN_MOVEMENT_SQL),
    (ml.decode_labels, ml.DECODE_LABELS_SQL),
    (lb.churn_labels, lb.CHURN_LABELS_SQL),
    (lb.churn_labels_full_windows, lb.CHURN_LABELS_FULL_WINDOWS_SQL),
    (lb.churn_retention, lb.CHURN_RETENTION_SQL),
    (lb.cohort_retention, lb.COHORT_RETENTION_SQL),
    (lb.churn_funnel, lb.CHURN_FUNNEL_SQL),
    (lb.churn_rate, lb.CHURN_RATE_SQL),
    (lb.churn_rate_by_weekday, lb.CHURN_RATE_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    n = assert_same(job(spark, data_dir), sql, data_dir)
    assert n >= 0
