"""Prediction-log metrics: SQL agreement and a worked example."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import pytest

from tests.compare import assert_same
from viewpulse.functions.running import cumulative_sums, quantile_bucket
from viewpulse.operators import scores
from viewpulse.plans import monitoring as mo

CASES = [
    (mo.valid_scores, mo.VALID_SCORES_SQL),
    (mo.pr_curve, mo.PR_CURVE_SQL),
    (mo.roc_curve, mo.ROC_CURVE_SQL),
    (mo.roc_auc, mo.ROC_AUC_SQL),
    (mo.average_precision, mo.AVERAGE_PRECISION_SQL),
    (mo.best_f1_threshold, mo.BEST_F1_THRESHOLD_SQL),
    (mo.best_f1_threshold_exact, mo.BEST_F1_THRESHOLD_EXACT_SQL),
    (mo.apply_threshold, mo.APPLY_THRESHOLD_SQL),
    (mo.confusion_matrix, mo.CONFUSION_MATRIX_SQL),
    (mo.classification_report, mo.CLASSIFICATION_REPORT_SQL),
    (mo.score_histogram, mo.SCORE_HISTOGRAM_SQL),
    (mo.current_predictions, mo.CURRENT_PREDICTIONS_SQL),
    (mo.model_version_scorecard, mo.MODEL_VERSION_SCORECARD_SQL),
    (mo.score_drift, mo.SCORE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def _log(spark, rows):
    t = datetime(2025, 1, 2)
    data = [(i, v, f"d{i}", date(2025, 1, 1), s, y, t) for i, (v, s, y) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "score_id long, model_version string, domain_code string, event_date date, "
        "risk_score double, churn int, scored_at timestamp",
    )


def test_worked_example(spark):
    pts = [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 1), (0.4, 0), (0.2, 0)]
    log = _log(spark, [("v", s, y) for s, y in pts] + [("empty", float("nan"), 1)])
    valid = scores.valid_scores(log)
    curve = scores.score_curve(valid, buckets=4)
    auc = scores.roc_auc(curve).collect()[0]
    assert math.isclose(auc.roc_auc, 7 / 9, rel_tol=1e-12)
    ap = scores.average_precision(curve).collect()[0]
    assert math.isclose(ap.average_precision, 0.805556, abs_tol=1e-6)
    thr = {r.model_version: r for r in scores.best_f1_threshold(curve, log).collect()}
    assert thr["v"].threshold == 0.4 and math.isclose(thr["v"].best_f1, 6 / 7, rel_tol=1e-9)
    assert thr["empty"].threshold == 0.5 and thr["empty"].best_f1 is None
    exact = {r.model_version: r.threshold for r in scores.best_f1_threshold(curve, log, exact=True).collect()}
    assert exact["v"] == 0.6
    cm = scores.confusion_matrix(scores.apply_threshold(valid, scores.best_f1_threshold(curve, log))).collect()[0]
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (1, 2, 0, 3)


def test_ties_single_class_and_bounds(spark):
    rows = [("v", 0.5, 1), ("v", 0.5, 0), ("v", 1.0, 1), ("v", 0.0, 0), ("v", 1.2, 1),
            ("one", 0.3, 1), ("one", 0.7, 1)]
    log = _log(spark, rows)
    valid = scores.valid_scores(log)
    assert valid.count() == 6
    curve = scores.score_curve(valid, buckets=3)
    auc = {r.model_version: r for r in scores.roc_auc(curve).collect()}
    # pairs: (1.0 vs 0.5) 1, (1.0 vs 0.0) 1, (0.5 vs 0.5) 0.5, (0.5 vs 0.0) 1 -> 3.5 / 4
    assert math.isclose(auc["v"].roc_auc, 3.5 / 4)
    assert auc["one"].roc_auc is None and auc["one"].negatives == 0
    hist = {(r.model_version, r.bin): r.rows for r in scores.score_histogram(valid).collect()}
    assert hist[("v", 50)] == 1 and hist[("v", 26)] == 2 and hist[("v", 1)] == 1
    assert sum(v for (m, _), v in hist.items() if m == "v") == 4


def test_running_sums_match_plain_window(spark):
    """Bucketed running sums equal a single ordered pass, for any bucket count."""
    import random

    rng = random.Random(7)
    data = [(g, rng.random(), rng.randint(0, 3)) for g in ("a", "b", "c") for _ in range(300)]
    df = spark.createDataFrame(data, "g string, x double, w int").dropDuplicates(["g", "x"])
    expect = {}
    for g in ("a", "b", "c"):
        run = 0
        for _, x, w in sorted((r for r in df.collect() if r.g == g), key=lambda r: r.x):
            run += w
            expect[(g, x)] = run
    for buckets in (1, 2, 7, 64):
        b = quantile_bucket(df, ["g"], "x", buckets)
        from pyspark.sql import functions as F

        out = cumulative_sums(b, ["g"], [F.col("x")], {"c": "w"}, "_bucket").collect()
        assert {(r.g, r.x): r.c for r in out} == expect


def test_binned_auc_follows_closely_packed_scores(spark):
    """Scores below 0.00001 that part the classes, and a large group of ties."""
    rows = [("packed", i * 1e-9, int(i >= 500)) for i in range(1000)]
    rows += [("tied", 0.5, i % 2) for i in range(300)] + [("tied", 0.5 + i / 1000, 1) for i in range(100)]
    valid = spark.createDataFrame(rows, "model_version string, risk_score double, churn int")
    exact = {r.model_version: r.roc_auc for r in scores.roc_auc(scores.score_curve(valid)).collect()}
    binned = {r.model_version: r.roc_auc_approx for r in scores.approx_roc_auc(valid).collect()}
    assert exact["packed"] == 1.0
    assert all(abs(exact[v] - binned[v]) < 0.01 for v in exact)
