"""Model-monitoring jobs over the published prediction log.

Evaluation rows are the published predictions with a known outcome and a
score inside [0, 1]; every metric is taken per model version. The ``*_SQL``
constants state the exact results over a view named ``prediction_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import ratio_or_zero
from viewpulse.operators import scores
from viewpulse.plans.common import keep, output_dir, prediction_log
from viewpulse.sources.tables import reliable_checkpoint


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.valid_scores(prediction_log(spark, data_dir))


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_curve(_valid(spark, data_dir))


def shared_curve(valid: DataFrame) -> DataFrame:
    """The curve table computed once and stored in the checkpoint folder,
    for jobs that read it several times (thresholds, confusion, scorecard).
    Reliable checkpoints survive lost executors; the curve has one row per
    version and distinct score."""
    return reliable_checkpoint(scores.score_curve(valid))


def valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published predictions with a known outcome and a score in [0, 1]."""
    return _valid(spark, data_dir)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct score, per model version."""
    return scores.pr_curve(_curve(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct score plus an origin row, per version."""
    return scores.roc_curve(_curve(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model version, ties counted half."""
    return scores.roc_auc(_curve(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step-wise PR area) per model version."""
    return scores.average_precision(_curve(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested threshold: one distinct score below the best-F1 score."""
    log = prediction_log(spark, data_dir)
    return scores.best_f1_threshold(shared_curve(scores.valid_scores(log)), log)


def best_f1_threshold_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold that truly maximises F1 per model version."""
    log = prediction_log(spark, data_dir)
    return scores.best_f1_threshold(shared_curve(scores.valid_scores(log)), log, exact=True)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions at each version's suggested threshold."""
    log = prediction_log(spark, data_dir)
    valid = scores.valid_scores(log)
    return scores.apply_threshold(valid, scores.best_f1_threshold(shared_curve(valid), log))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two counts at each version's suggested threshold."""
    return scores.confusion_matrix(apply_threshold(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return scores.classification_report(confusion_matrix(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores in 50 equal bins on [0, 1] per version, empty bins kept."""
    return scores.score_histogram(_valid(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per version from 10,000 score bins."""
    return scores.approx_roc_auc(_valid(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and week of the scored day: rows, mean score, observed
    churn rate and share flagged at the version's suggested threshold."""
    log = prediction_log(spark, data_dir)
    valid = scores.valid_scores(log, keep=["score_id", "model_version", "event_date"])
    thr = scores.best_f1_threshold(shared_curve(valid), log)
    return scores.score_drift(valid, thr)


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published prediction per version, domain and day."""
    log = prediction_log(spark, data_dir)
    cols = ["score_id", "model_version", "domain_code", "event_date", "risk_score", "churn", "scored_at"]
    return scores.latest_per_key(
        log, ["model_version", "domain_code", "event_date"], ["scored_at", "score_id"], cols
    )


def model_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monitoring row per model version: counts, AUC, AP, threshold, F1."""
    log = prediction_log(spark, data_dir)
    valid = scores.valid_scores(log)
    curve = shared_curve(valid)
    thr = scores.best_f1_threshold(curve, log)
    cm = scores.confusion_matrix(scores.apply_threshold(valid, thr))
    published = log.groupBy("model_version").agg(F.count(F.lit(1)).cast("long").alias("published_rows"))
    counts = valid.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("long").alias("valid_rows"),
        F.count_if(F.col("churn") == 1).cast("long").alias("positives"),
    )
    f1 = cm.select(
        "model_version",
        ratio_or_zero(F.lit(2.0) * F.col("tp"), F.lit(2.0) * F.col("tp") + F.col("fp") + F.col("fn"))
        .alias("f1_at_threshold"),
    )
    out = (
        published.join(counts, "model_version", "left")
        .join(scores.roc_auc(curve).select("model_version", "roc_auc"), "model_version", "left")
        .join(scores.average_precision(curve), "model_version", "left")
        .join(thr, "model_version", "left")
        .join(f1, "model_version", "left")
    )
    return out.select(
        "model_version",
        "published_rows",
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        "roc_auc",
        "average_precision",
        "threshold",
        "best_f1",
        F.coalesce("f1_at_threshold", F.lit(0.0)).alias("f1_at_threshold"),
    )


def outcome_backfill(spark: SparkSession, data_dir: str, labelled: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The prediction log with outcomes filled in from newly labelled days, so
    that recent scores can be evaluated; kept under ``out_dir/outcomes``."""
    filled = scores.fill_outcomes(prediction_log(spark, data_dir), labelled)
    return keep(spark, filled, f"{output_dir(spark, out_dir, 'outcome_backfill')}/outcomes")


# ---------------------------------------------------------------- oracle SQL

VALID_SCORES_SQL = (
    "SELECT score_id, model_version, risk_score, churn FROM prediction_log "
    "WHERE churn IS NOT NULL AND risk_score IS NOT NULL AND NOT isnan(risk_score) "
    "AND risk_score >= 0 AND risk_score <= 1"
)

_CURVE = (
    f"valid AS ({VALID_SCORES_SQL}), "
    "pts AS (SELECT model_version, risk_score, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS pos, "
    "SUM(CASE WHEN churn = 1 THEN 0 ELSE 1 END) AS neg FROM valid GROUP BY model_version, risk_score), "
    "curve AS (SELECT model_version, risk_score, pos, neg, "
    "SUM(pos) OVER (PARTITION BY model_version ORDER BY risk_score DESC ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS tp, "
    "SUM(neg) OVER (PARTITION BY model_version ORDER BY risk_score DESC ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS fp, "
    "SUM(pos) OVER (PARTITION BY model_version) AS P, SUM(neg) OVER (PARTITION BY model_version) AS N "
    "FROM pts)"
)

PR_CURVE_SQL = (
    f"WITH {_CURVE} SELECT model_version, risk_score AS threshold, CAST(tp AS BIGINT) AS tp, "
    "CAST(fp AS BIGINT) AS fp, tp / CAST(tp + fp AS DOUBLE) AS precision, "
    "CASE WHEN P = 0 THEN NULL ELSE tp / CAST(P AS DOUBLE) END AS recall FROM curve"
)

ROC_CURVE_SQL = (
    f"WITH {_CURVE} SELECT model_version, risk_score AS threshold, "
    "CASE WHEN N = 0 THEN NULL ELSE fp / CAST(N AS DOUBLE) END AS fpr, "
    "CASE WHEN P = 0 THEN NULL ELSE tp / CAST(P AS DOUBLE) END AS tpr FROM curve "
    "UNION ALL SELECT DISTINCT model_version, CAST(NULL AS DOUBLE), "
    "CASE WHEN N > 0 THEN 0.0::DOUBLE END, CASE WHEN P > 0 THEN 0.0::DOUBLE END FROM curve"
)

# Pairwise definition: share of (positive, negative) pairs ranked correctly.
ROC_AUC_SQL = (
    f"WITH valid AS ({VALID_SCORES_SQL}), "
    "c AS (SELECT model_version, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS P, "
    "SUM(CASE WHEN churn = 1 THEN 0 ELSE 1 END) AS N FROM valid GROUP BY model_version), "
    "pairs AS (SELECT p.model_version, SUM(CASE WHEN p.risk_score > n.risk_score THEN 1.0 "
    "WHEN p.risk_score = n.risk_score THEN 0.5 ELSE 0.0 END) AS good FROM valid p JOIN valid n "
    "ON p.model_version = n.model_version AND p.churn = 1 AND n.churn <> 1 GROUP BY p.model_version) "
    "SELECT c.model_version, CAST(c.P AS BIGINT) AS positives, CAST(c.N AS BIGINT) AS negatives, "
    "CASE WHEN c.P = 0 OR c.N = 0 THEN NULL ELSE pairs.good / (CAST(c.P AS DOUBLE) * c.N) END AS roc_auc "
    "FROM c LEFT JOIN pairs ON pairs.model_version = c.model_version"
)

AVERAGE_PRECISION_SQL = (
    f"WITH {_CURVE}, pr AS (SELECT model_version, risk_score, tp / CAST(tp + fp AS DOUBLE) AS prec, "
    "CASE WHEN P = 0 THEN NULL ELSE tp / CAST(P AS DOUBLE) END AS rec FROM curve), "
    "steps AS (SELECT model_version, prec, rec - COALESCE(LAG(rec) OVER (PARTITION BY model_version "
    "ORDER BY risk_score DESC), 0) AS gain FROM pr) "
    "SELECT model_version, SUM(gain * prec) AS average_precision FROM steps GROUP BY model_version"
)

_F1 = (
    f"{_CURVE}, f AS (SELECT model_version, risk_score, "
    "2 * (tp / CAST(tp + fp AS DOUBLE)) * (tp / CAST(NULLIF(P, 0) AS DOUBLE)) / "
    "((tp / CAST(tp + fp AS DOUBLE)) + (tp / CAST(NULLIF(P, 0) AS DOUBLE)) + 1e-12) AS f1 FROM curve), "
    "best AS (SELECT model_version, MAX(f1) AS best_f1 FROM f GROUP BY model_version), "
    "best_score AS (SELECT f.model_version, MIN(f.risk_score) AS s FROM f JOIN best b "
    "ON b.model_version = f.model_version AND f.f1 = b.best_f1 GROUP BY f.model_version), "
    "below AS (SELECT f.model_version, MAX(f.risk_score) AS s FROM f JOIN best_score b "
    "ON b.model_version = f.model_version AND f.risk_score < b.s GROUP BY f.model_version), "
    "versions AS (SELECT DISTINCT model_version FROM prediction_log)"
)

BEST_F1_THRESHOLD_SQL = (
    f"WITH {_F1} SELECT v.model_version, COALESCE(below.s, best_score.s, 0.5) AS threshold, best.best_f1 "
    "FROM versions v LEFT JOIN best ON best.model_version = v.model_version "
    "LEFT JOIN best_score ON best_score.model_version = v.model_version "
    "LEFT JOIN below ON below.model_version = v.model_version"
)

BEST_F1_THRESHOLD_EXACT_SQL = (
    f"WITH {_F1} SELECT v.model_version, COALESCE(best_score.s, 0.5) AS threshold, best.best_f1 "
    "FROM versions v LEFT JOIN best ON best.model_version = v.model_version "
    "LEFT JOIN best_score ON best_score.model_version = v.model_version"
)

APPLY_THRESHOLD_SQL = (
    f"WITH thr AS ({BEST_F1_THRESHOLD_SQL}), valid AS ({VALID_SCORES_SQL}) "
    "SELECT v.score_id, v.model_version, v.risk_score, v.churn, t.threshold, "
    "CAST(CASE WHEN v.risk_score >= t.threshold THEN 1 ELSE 0 END AS INTEGER) AS predicted_churn "
    "FROM valid v LEFT JOIN thr t ON t.model_version = v.model_version"
)

CONFUSION_MATRIX_SQL = (
    f"WITH a AS ({APPLY_THRESHOLD_SQL}) SELECT model_version, "
    "CAST(SUM(CASE WHEN churn = 0 AND predicted_churn = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn, "
    "CAST(SUM(CASE WHEN churn = 0 AND predicted_churn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp, "
    "CAST(SUM(CASE WHEN churn = 1 AND predicted_churn = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn, "
    "CAST(SUM(CASE WHEN churn = 1 AND predicted_churn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp "
    "FROM a GROUP BY model_version"
)


def _div0(a: str, b: str) -> str:
    return f"COALESCE(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0.0)"


CLASSIFICATION_REPORT_SQL = (
    f"WITH cm AS ({CONFUSION_MATRIX_SQL}), k AS (SELECT model_version, "
    f"{_div0('tn', 'tn + fn')} AS p0, {_div0('tn', 'tn + fp')} AS r0, "
    f"{_div0('tp', 'tp + fp')} AS p1, {_div0('tp', 'tp + fn')} AS r1, "
    "tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n, "
    f"{_div0('tn + tp', 'tn + fp + fn + tp')} AS acc FROM cm), "
    f"k2 AS (SELECT *, {_div0('2 * p0 * r0', 'p0 + r0')} AS f0, {_div0('2 * p1 * r1', 'p1 + r1')} AS f1 FROM k) "
    "SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, "
    "CAST(s0 AS BIGINT) AS support FROM k2 "
    "UNION ALL SELECT model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k2 "
    "UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM k2 "
    "UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, "
    "CAST(n AS BIGINT) FROM k2 "
    f"UNION ALL SELECT model_version, 'weighted avg', {_div0('p0 * s0 + p1 * s1', 'n')}, "
    f"{_div0('r0 * s0 + r1 * s1', 'n')}, {_div0('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM k2"
)

# Bin membership by comparing with the bounds themselves.
SCORE_HISTOGRAM_SQL = (
    f"WITH valid AS ({VALID_SCORES_SQL}), bins AS (SELECT UNNEST(range(1, 51)) AS bin), "
    "grid AS (SELECT DISTINCT v.model_version, b.bin FROM valid v, bins b), "
    "hits AS (SELECT v.model_version, b.bin, COUNT(*) AS n FROM valid v JOIN bins b "
    "ON v.risk_score >= (b.bin - 1) / CAST(50 AS DOUBLE) AND (v.risk_score < b.bin / CAST(50 AS DOUBLE) OR (b.bin = 50 AND v.risk_score <= 1)) "
    "GROUP BY v.model_version, b.bin) "
    "SELECT g.model_version, CAST(g.bin AS INTEGER) AS bin, (g.bin - 1) / CAST(50 AS DOUBLE) AS bin_low, "
    "g.bin / CAST(50 AS DOUBLE) AS bin_high, CAST(COALESCE(h.n, 0) AS BIGINT) AS rows FROM grid g "
    "LEFT JOIN hits h ON h.model_version = g.model_version AND h.bin = g.bin"
)

CURRENT_PREDICTIONS_SQL = (
    "SELECT score_id, model_version, domain_code, event_date, risk_score, churn, scored_at FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, domain_code, event_date "
    "ORDER BY scored_at DESC, score_id DESC) AS rn FROM prediction_log) WHERE rn = 1"
)

MODEL_VERSION_SCORECARD_SQL = (
    f"WITH auc AS ({ROC_AUC_SQL}), ap AS ({AVERAGE_PRECISION_SQL}), thr AS ({BEST_F1_THRESHOLD_SQL}), "
    f"cm AS ({CONFUSION_MATRIX_SQL}), valid AS ({VALID_SCORES_SQL}), "
    "pub AS (SELECT model_version, COUNT(*) AS n FROM prediction_log GROUP BY model_version), "
    "vc AS (SELECT model_version, COUNT(*) AS n, SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS pos "
    "FROM valid GROUP BY model_version) "
    "SELECT pub.model_version, CAST(pub.n AS BIGINT) AS published_rows, "
    "CAST(COALESCE(vc.n, 0) AS BIGINT) AS valid_rows, CAST(COALESCE(vc.pos, 0) AS BIGINT) AS positives, "
    "auc.roc_auc, ap.average_precision, thr.threshold, thr.best_f1, "
    f"{_div0('2 * cm.tp', '2 * cm.tp + cm.fp + cm.fn')} AS f1_at_threshold FROM pub "
    "LEFT JOIN vc ON vc.model_version = pub.model_version "
    "LEFT JOIN auc ON auc.model_version = pub.model_version "
    "LEFT JOIN ap ON ap.model_version = pub.model_version "
    "LEFT JOIN thr ON thr.model_version = pub.model_version "
    "LEFT JOIN cm ON cm.model_version = pub.model_version"
)

SCORE_DRIFT_SQL = (
    f"WITH thr AS ({BEST_F1_THRESHOLD_SQL}), v AS (SELECT model_version, event_date, risk_score, churn "
    "FROM prediction_log WHERE churn IS NOT NULL AND risk_score IS NOT NULL AND NOT isnan(risk_score) "
    "AND risk_score >= 0 AND risk_score <= 1) "
    "SELECT v.model_version, CAST(date_trunc('week', v.event_date) AS DATE) AS week_start, "
    "CAST(COUNT(*) AS BIGINT) AS rows, AVG(v.risk_score) AS mean_score, AVG(CAST(v.churn AS DOUBLE)) AS churn_rate, "
    "AVG(CASE WHEN v.risk_score >= t.threshold THEN 1.0 ELSE 0.0 END) AS flagged_share "
    "FROM v LEFT JOIN thr t ON t.model_version = v.model_version GROUP BY 1, 2"
)
