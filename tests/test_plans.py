"""Physical plans: built-in expressions only, pruning and pushdown reach the scan."""

from __future__ import annotations

import pytest

from viewpulse.plans import exploration as ex
from viewpulse.plans import ingest as ig
from viewpulse.plans import labelling as lb
from viewpulse.plans import monitoring as mo

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

JOBS = [ex.daily_views, ex.engagement_kpis, ex.daily_share, ex.data_quirks_report, ex.activity_streaks_padded,
        lb.churn_labels_full_windows, lb.cohort_retention, lb.churn_funnel, lb.missing_dates_summary,
        mo.pr_curve, mo.roc_auc, mo.average_precision, mo.score_histogram, mo.current_predictions,
        ig.parse_log_lines, ig.strict_line_routing, ig.expectation_metrics, ig.late_file_report]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_trend_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(ex.domain_trend(spark, sf001))
    assert "EqualTo(domain_code,qv)" in plan
    assert "ReadSchema: struct<domain_code:string,event_date:date,count_views:bigint>" in plan


def test_parse_reads_two_columns(spark, sf001):
    plan = _plan(ig.parse_log_lines(spark, sf001))
    assert "ReadSchema: struct<source_path:string,value:string>" in plan
    assert "StringStartsWith(value" in plan
