"""Evaluation of published churn scores, per model version (or any grouping).

Most metrics come from one **curve table**: per group and distinct score,
the positives and negatives at that score and the running ``tp`` and ``fp``
over all scores at or above it. A model version can hold a large share of all
rows, so the running sums are not one window per version: they run inside
quantile buckets of the score with bucket offsets added
(:mod:`viewpulse.functions.running`). Everything after the curve is plain
aggregation: ROC AUC is ``sum(neg * (tp - pos / 2)) / (P * N)`` and average
precision is ``sum(pos * tp / (tp + fp)) / P``, with no ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import monday_of, ratio, ratio_or_zero
from viewpulse.functions.running import DEFAULT_BUCKETS, bucket_below, cumulative_sums, quantile_bucket

GROUP = ("model_version",)
SCORE, LABEL = "risk_score", "churn"
F1_EPS = 1e-12
DEFAULT_THRESHOLD = 0.5


def valid_scores(
    scored: DataFrame, score: str = SCORE, label: str = LABEL, keep: Sequence[str] = ("score_id", "model_version")
) -> DataFrame:
    """Rows with a known outcome and a score inside [0, 1] (NaN excluded)."""
    s = F.col(score)
    ok = F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1)
    return scored.filter(ok).select(*keep, score, label)


def score_curve(
    valid: DataFrame,
    group: Sequence[str] = GROUP,
    score: str = SCORE,
    label: str = LABEL,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """The curve table: one row per group and distinct score.

    ``group`` must name at least one column (a model version, a segment).

    Columns: group, ``score``, ``pos``, ``neg`` (rows at that score), ``tp``
    and ``fp`` (rows at or above it), ``P`` and ``N`` (group totals).

    ``buckets`` quantile buckets split each group's order so that a group
    holding a large share of the rows is ranked by many tasks.
    """
    points = valid.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )
    return _ranked_points(points, list(group), score, buckets)


def curve_of_points(points: DataFrame, group: Sequence[str], score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The curve table from counts ``pos`` and ``neg`` per group and score,
    which may come in several parts."""
    summed = points.groupBy(*group, score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _ranked_points(summed, list(group), score, buckets)


def _ranked_points(points: DataFrame, g: list[str], score: str, buckets: int) -> DataFrame:
    keyed = quantile_bucket(points.withColumn("_key", -F.col(score)), g, "_key", buckets)
    cum = cumulative_sums(
        keyed, g, [F.col(score).desc()], {"tp": "pos", "fp": "neg"}, "_bucket"
    ).drop("_key", "_bucket")
    totals = points.groupBy(*g).agg(
        F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N")
    )
    # One row per group: sent to the points, which stay where they are.
    return cum.join(F.broadcast(totals), g)


def pr_curve(curve: DataFrame, group: Sequence[str] = GROUP, score: str = SCORE) -> DataFrame:
    """Precision and recall at each distinct score (no added end points)."""
    return curve.select(
        *group,
        F.col(score).alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio("tp", "P").alias("recall"),
    )


def roc_curve(curve: DataFrame, group: Sequence[str] = GROUP, score: str = SCORE) -> DataFrame:
    """False and true positive rates per distinct score, plus an origin row
    (threshold NULL, both rates 0) per group. Collinear points are kept. A
    rate is NULL on all rows of a group without rows of its class."""
    pts = curve.select(
        *group, F.col(score).alias("threshold"),
        ratio("fp", "N").alias("fpr"), ratio("tp", "P").alias("tpr"),
    )
    origin = curve.select(*group, "P", "N").distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, 0.0).alias("fpr"), F.when(F.col("P") > 0, 0.0).alias("tpr"),
    )
    return pts.unionByName(origin)


def roc_auc(curve: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Trapezoid area under the ROC curve; ties count one half.

    Each distinct score adds ``neg * (tp - pos / 2)`` pairs ranked correctly,
    so the area is a plain aggregate. NULL without positives or negatives.
    """
    agg = curve.groupBy(*group).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_pairs"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *group,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(den > 0, F.col("_pairs") / den).alias("roc_auc"),
    )


def average_precision(curve: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Step-wise area under the PR curve: sum of precision times recall gain.

    Not the trapezoid area. NULL for a group without positives.
    """
    prec = F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))
    agg = curve.groupBy(*group).agg(
        F.first("P").alias("_P"), F.sum(F.col("pos") * prec).alias("_s")
    )
    return agg.select(*group, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def areas(curve: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """:func:`roc_auc` and :func:`average_precision` in one pass."""
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))
    pairs = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    possible = F.first("P").cast("double") * F.first("N")
    return curve.groupBy(*group).agg(
        F.when(possible > 0, pairs / possible).alias("roc_auc"),
        F.when(F.first("P") > 0, F.sum(F.col("pos") * precision) / F.first("P")).alias("average_precision"),
    )


def separation_by_column(rows: DataFrame, known: Sequence[str], future: Sequence[str], label: str = LABEL) -> DataFrame:
    """ROC AUC of each column alone, and how far it is from telling nothing.

    One row per column of ``known`` and ``future``: the latter look ahead of
    the day that is scored. Rows where a column is NULL don't count for it; a
    column without rows of both classes has no AUC.
    """
    entry = lambda c, ahead: F.struct(F.lit(c).alias("feature"), F.lit(ahead).alias("uses_future"))
    columns = F.array(*[entry(c, False) for c in known], *[entry(c, True) for c in future])
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in [*known, *future]])
    long = rows.select(label, F.inline(values)).filter("value is not null")
    curve = score_curve(long, ["feature"], "value", label)
    found = curve.groupBy("feature").agg((F.first("P") + F.first("N")).alias("n")).join(areas(curve, ["feature"]), "feature")
    return rows.sparkSession.range(1).select(F.inline(columns)).join(found, "feature", "left").select(
        "feature", "uses_future", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"), "roc_auc",
        F.abs(2 * F.col("roc_auc") - 1).alias("separation"),
    )


def ranked(rows: DataFrame, score: str, tie: str, name: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``name``: 1 for the highest ``score``, equal ones by ``tie``."""
    keyed = quantile_bucket(rows.withColumn("_key", -F.col(score)), [], "_key", buckets)
    return cumulative_sums(keyed, [], [F.col("_key"), F.col(tie)], {name: F.lit(1).cast("long")}, "_bucket").drop("_key", "_bucket")


def _f1(curve: DataFrame) -> DataFrame:
    p = ratio("tp", F.col("tp") + F.col("fp"))
    r = ratio("tp", "P")
    return curve.withColumn("f1", F.lit(2.0) * p * r / (p + r + F.lit(F1_EPS)))


def best_f1_threshold(
    curve: DataFrame,
    groups: DataFrame,
    group: Sequence[str] = GROUP,
    score: str = SCORE,
    exact: bool = False,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Decision threshold per group from the F1-maximising score.

    The best point is the lowest distinct score with the highest F1. By
    default the threshold is the next lower distinct score (or the best one
    when it is the lowest): the suggested threshold of the monitoring
    reports, one step more permissive than the best point. ``exact=True``
    returns the best score itself. Groups listed in
    ``groups`` without valid rows get ``default`` and a NULL ``best_f1``.
    """
    g = list(group)
    with_f1 = _f1(curve)
    best = with_f1.filter(F.col("f1").isNotNull()).groupBy(*g).agg(
        F.max(F.struct(F.col("f1"), (-F.col(score)).alias("neg_score"))).alias("_b")
    ).select(*g, F.col("_b.f1").alias("best_f1"), (-F.col("_b.neg_score")).alias("_best_score"))
    if exact:
        chosen = best.select(*g, "best_f1", F.col("_best_score").alias("_thr"))
    else:
        lower = (
            with_f1.select(*g, score)
            .join(F.broadcast(best.select(*g, "_best_score")), g)
            .filter(F.col(score) < F.col("_best_score"))
            .groupBy(*g)
            .agg(F.max(score).alias("_below"))
        )
        chosen = best.join(lower, g, "left").select(
            *g, "best_f1", F.coalesce("_below", "_best_score").alias("_thr")
        )
    return groups.select(*g).distinct().join(chosen, g, "left").select(
        *g,
        F.coalesce(F.col("_thr"), F.lit(float(default))).alias("threshold"),
        F.col("best_f1"),
    )


def apply_threshold(valid: DataFrame, thresholds: DataFrame, group: Sequence[str] = GROUP,
                    score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Hard predictions: 1 when the score reaches the group's threshold.

    ``thresholds`` has one row per group (a dimension, not a fact table).
    """
    return valid.join(F.broadcast(thresholds.select(*group, "threshold")), list(group), "left").select(
        *valid.columns,
        "threshold",
        F.when(F.col(score) >= F.col("threshold"), 1).otherwise(0).cast("int").alias("predicted_churn"),
    )


def confusion_matrix(predicted: DataFrame, group: Sequence[str] = GROUP, label: str = LABEL,
                     prediction: str = "predicted_churn") -> DataFrame:
    """``tn``, ``fp``, ``fn``, ``tp`` per group; empty cells are 0."""
    y, p = F.col(label), F.col(prediction)
    return predicted.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    )


def classification_report(confusion: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Per class precision, recall, F1 and support, with accuracy and macro
    and weighted means; five rows per group. A 0/0 ratio is 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    allc = tn + fp + fn + tp
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    s0, s1 = (tn + fp), (tp + fn)
    base = confusion.select(
        *group,
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.cast("long").alias("s0"), s1.cast("long").alias("s1"), allc.cast("long").alias("n"),
        ratio_or_zero(tn + tp, allc).alias("acc"),
    )
    f0 = ratio_or_zero(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = ratio_or_zero(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.withColumn("f0", f0).withColumn("f1", f1)

    def row(lbl, p, r, f, s):
        return F.struct(F.lit(lbl).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("long").alias("support"))

    c = F.col

    def weighted(a: str, b: str):
        return ratio_or_zero(c(a) * c("s0") + c(b) * c("s1"), c("n"))

    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), c("n")),
    )
    return base.select(*group, F.inline(rows))


def score_histogram(valid: DataFrame, bins: int = 50, group: Sequence[str] = GROUP,
                    score: str = SCORE) -> DataFrame:
    """Counts in ``bins`` equal bins on [0, 1]; bin ``b`` covers
    [(b-1)/bins, b/bins) and the last bin also holds 1.0. Empty bins are 0.

    The bin index is corrected against the bounds themselves, so a score
    equal to a bound always lands in the bin that starts there.
    """
    s = F.col(score)
    b0 = F.floor(s * bins).cast("int")
    b1 = (F.when(s >= (b0 + 1) / F.lit(float(bins)), b0 + 1)
          .when(s < b0 / F.lit(float(bins)), b0 - 1).otherwise(b0))
    counts = valid.select(*group, F.least(b1 + 1, F.lit(bins)).alias("bin")).groupBy(*group, "bin").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    grid = valid.select(*group).distinct().select(
        *group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, [*group, "bin"], "left").select(
        *group,
        F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def approx_roc_auc(valid: DataFrame, bins: int = 1000, group: Sequence[str] = GROUP,
                   score: str = SCORE, label: str = LABEL) -> DataFrame:
    """ROC AUC from binned scores: one aggregate to a bounded table per group,
    then a window over that table.

    Bins lie between quantiles of the positives' scores, and each quantile is
    a bin of its own. Pairs in one bin count as ties, so the error is at most
    half of the positives' share in a bin, however closely scores are packed.
    """
    probs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    bounds = valid.filter(F.col(label) == 1).groupBy(*group).agg(
        F.percentile_approx(score, probs, 10 * bins).alias("_bounds")
    )
    placed = bucket_below(valid.join(F.broadcast(bounds), list(group), "left"), "_bounds", score, bins + 1, "_below")
    at_bound = F.coalesce(F.get("_bounds", F.col("_below")) == F.col(score), F.lit(False))
    b = 2 * F.col("_below") + at_bound.cast("int")
    hist = placed.groupBy(*group, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )
    w = Window.partitionBy(*group).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("tp", F.sum("pos").over(w))
    agg = cum.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_pairs"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*group, "positives", "negatives",
                      F.when(den > 0, F.col("_pairs") / den).alias("roc_auc_approx"))


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key, all ``columns`` kept.

    A ``max(struct(...))`` aggregate: partial aggregation combines a hot key
    inside each input task, unlike a ``row_number`` window, which would put all
    rows of a key in one task.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    picked = log.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_m"))
    return picked.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in [*order, *rest]]).select(*columns)


def score_drift(valid: DataFrame, thresholds: DataFrame, date: str = "event_date",
                group: Sequence[str] = GROUP, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Per group and Monday-based week of the scored day: rows, mean score,
    observed churn rate and the share of scores at or above the group's
    suggested threshold."""
    rows = apply_threshold(valid, thresholds, group, score, label)
    return rows.groupBy(*group, monday_of(date).alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"),
        F.avg(F.col("predicted_churn").cast("double")).alias("flagged_share"),
    )


def fill_outcomes(log: DataFrame, labelled: DataFrame, keys: Sequence[str] = ("domain_code", "event_date"),
                  label: str = LABEL) -> DataFrame:
    """Fill in missing outcomes of published scores from labelled days.

    ``outcome_source`` says where an outcome is from: ``published`` stays as
    it was; ``labelled`` is final, as all days that it looks ahead to are in;
    ``provisional`` may still change; ``open`` is not known yet. Only rows
    without an outcome take part in the join.
    """
    ahead = [F.col(c).isNotNull() for c in labelled.columns if c.startswith("views_plus_")]
    found = labelled.select(*keys, F.col(label).alias("_found"), reduce(and_, ahead).alias("_final"))
    source = F.when(F.col("_found").isNull(), "open").when(F.col("_final"), "labelled").otherwise("provisional")
    missing = log.filter(F.col(label).isNull()).join(found, list(keys), "left")
    filled = missing.withColumn(label, F.col("_found").cast(log.schema[label].dataType)).withColumn("outcome_source", source)
    known = log.filter(F.col(label).isNotNull()).withColumn("outcome_source", F.lit("published"))
    return known.unionByName(filled.select(known.columns))
