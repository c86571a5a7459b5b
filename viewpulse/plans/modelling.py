"""Modelling jobs: features, folds, tuning, the churn model and explanations.

A training run writes the feature table once and reads it back, so the many
fits of a grid search start from stored columns instead of recomputing the
padding and label windows. Each job takes the run to use, or the one of the
daily table as it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators import boosting, churn, explain, features, model, scores, timeseries
from viewpulse.operators.features import FEATURES, LABEL
from viewpulse.operators.trees import Tree
from viewpulse.plans.common import daily_history, keep, output_dir
from viewpulse.plans.labelling import LABELLED_CTE, labelled_rows
from viewpulse.sources.tables import publish_table, reliable_checkpoint

FOLDS = 5


# ---------------------------------------------------------------- features


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with the date replaced by six calendar parts."""
    return features.calendar_features(daily_history(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(daily_history(spark, data_dir))


def domain_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled domain code with its rank in code-point order."""
    return features.code_dictionary(_labelled(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 model features and the churn label, one row per labelled row."""
    lab = _labelled(spark, data_dir)
    return features.model_features(lab, features.code_dictionary(lab))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features with the original domain codes beside the encoded."""
    lab = _labelled(spark, data_dir)
    dictionary = features.code_dictionary(lab)
    return features.decode_labels(features.model_features(lab, dictionary), dictionary)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative labels and the positive-class weight."""
    return features.class_balance(_labelled(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds per labelled row, class ratio kept."""
    lab = _labelled(spark, data_dir).select("domain_code", "event_date", "churn")
    return features.stratified_folds(lab, k=FOLDS, seed=model.SEED)

def feature_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each column alone tells churn from non-churn, look-ahead
    columns included: a value near 1 gives the label away."""
    lab = _labelled(spark, data_dir)
    rows = _with_features(lab, features.code_dictionary(lab))
    return scores.separation_by_column(rows, FEATURES, features.FUTURE_COLUMNS)


# ---------------------------------------------------------------- training runs


def _with_features(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``rows`` with the model's features. The domain and the date stay, as
    ``domain_code_original`` and ``event_date``, so that scores and
    contributions can be reported per domain-day."""
    named = rows.withColumn("domain_code_original", F.col("domain_code"))
    coded = features.encode_labels(named, dictionary)
    return coded.select("*", *features.calendar_parts(F.col("event_date"), "event_date"))


#: A model of a search: setting, fold left out (None: none), class-weighted.
Key = tuple[model.Setting, int | None, bool]


def _plain(setting: model.Setting) -> model.Setting:
    """Settings that allow the same trees are one, and fitted once."""
    return model.Setting(setting.learning_rate, setting.max_depth, setting.leaves)


class TrainingRun:
    """All that is learned from one state of the daily table.

    Each step writes its table under ``out`` when it is first asked for, and
    the steps after it start from those files. The models of a search are
    grown side by side, see ``boosting``; ``rows_per_task`` is its limit for
    models that are grown in a task each.
    """

    def __init__(
        self, spark: SparkSession, daily: DataFrame, out: str, settings: Sequence[model.Setting] | None = None,
        rounds: int = model.ROUNDS, folds: int = FOLDS, rows_per_task: int = 500_000,
    ):
        self.spark, self.daily, self.out = spark, daily, out
        self.settings = list(settings or model.grid())
        self.rounds, self.folds, self.rows_per_task = rounds, folds, rows_per_task
        self._tables: dict[str, DataFrame] = {}
        self._models: dict[Key, list[Tree]] = {}

    def _table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = keep(self.spark, make(), f"{self.out}/{name}")
        return self._tables[name]

    def dictionary(self) -> DataFrame:
        return self._table("dictionary", lambda: features.code_dictionary(labelled_rows(self.daily)))

    def training(self) -> DataFrame:
        """Features, label, fold and row keys.

        The table has a file per core at least, as scoring and explaining a row
        takes long for its size.
        """

        def make() -> DataFrame:
            lab = labelled_rows(self.daily)
            rows = features.stratified_folds(lab, k=self.folds, seed=model.SEED)
            table = _with_features(rows, self.dictionary()).select(
                *FEATURES, F.col(LABEL).cast("int").alias(LABEL), "fold", "domain_code_original", "event_date"
            )
            cores = self.spark.sparkContext.defaultParallelism
            return table.repartition(cores, "domain_code", "event_date").sortWithinPartitions("domain_code", "event_date")

        return self._table("training", make)

    def grow(self, rows: DataFrame, fits: Sequence[boosting.Fit]) -> list[list[Tree]]:
        return boosting.fit_all(
            rows, fits, FEATURES, LABEL, ["domain_code_original", "event_date"], self.rounds, self.rows_per_task, seed=model.SEED
        )

    def models(self, keys: Sequence[Key]) -> list[list[Tree]]:
        """The trees of several models; those not grown yet are grown together."""
        todo = [key for key in dict.fromkeys(keys) if key not in self._models]
        if todo:
            balance = features.class_balance(self.training()).first()
            fits = [
                boosting.Fit(s.learning_rate, s.max_depth, s.leaves, fold, balance.pos_weight if weighted else 1.0)
                for s, fold, weighted in todo
            ]
            self._models |= zip(todo, self.grow(self.training(), fits))
        return [self._models[key] for key in keys]

    def round_series(self, weighted: bool, settings: Sequence[model.Setting] | None = None, final: bool = False) -> DataFrame:
        """Validation ROC AUC after every round, per ``learning_rate``,
        ``max_depth``, ``leaves`` and fold, up to where patience ends, and
        the average precision at the best round on that round's row. With ``final``, each setting is also fitted on all rows
        on the way, so that the one selected is ready."""
        plain = list(dict.fromkeys(map(_plain, settings or self.settings)))
        names = {s: f"rounds_{'weighted' if weighted else 'plain'}_{s.learning_rate}_{s.max_depth}_{s.leaves}" for s in plain}
        todo = [s for s in plain if names[s] not in self._tables]
        if todo:
            keys = [(s, fold, weighted) for s in todo for fold in range(self.folds)]
            trees = self.models([*keys, *((s, None, weighted) for s in todo if final)])
            self._evaluate_rounds({names[s]: s for s in todo}, dict(zip(((todo.index(s), fold) for s, fold, _ in keys), trees)))
        return reduce(DataFrame.unionByName, [self._tables[names[s]] for s in plain])

    def _evaluate_rounds(self, todo: dict[str, model.Setting], trees: dict[tuple[int, int], list[Tree]]) -> None:
        # Tasks take one setting each, so that they count many rows of it at a time.
        valid = reduce(DataFrame.unionAll, [
            self.training().select(*FEATURES, LABEL, "fold", F.lit(i).alias("setting")) for i in range(len(todo))
        ])
        group = ["setting", "fold"]
        path = f"{self.out}/{'_and_'.join(todo)}"
        # Each of these tables is read several times; without them, each time would score or rank all rows again.
        every_round = keep(self.spark, model.round_auc(valid, trees, group), f"{path}_rounds")
        series = keep(self.spark, model.early_stopping(every_round, group), f"{path}_auc")
        best = {(r.setting, r.fold): trees[r.setting, r.fold][: r.best_round] for r in series.where("round = best_round").collect()}
        points = keep(self.spark, model.last_round_points(valid, best, group), f"{path}_points")
        curve = scores.curve_of_points(points, group, score="margin")
        precision = scores.average_precision(curve, group).withColumn("at", F.lit(True))
        series = series.withColumn("at", F.col("round") == F.col("best_round"))
        stored = keep(self.spark, series.join(precision, [*group, "at"], "left").drop("at"), path)
        for i, (name, setting) in enumerate(todo.items()):
            self._tables[name] = stored.where(F.col("setting") == i).drop("setting").select(
                F.lit(setting.learning_rate).alias("learning_rate"), F.lit(setting.max_depth).alias("max_depth"),
                F.lit(setting.leaves).alias("leaves"), "*",
            )

    def tuning(self, weighted: bool, metric: str) -> DataFrame:
        """Every setting with its mean metrics at the best round of each fold;
        ``selected`` marks the one with the highest mean of ``metric``."""

        def make() -> DataFrame:
            series = self.round_series(weighted, final=weighted)
            at_best = series.where("round = best_round").groupBy("learning_rate", "max_depth", "leaves").agg(
                F.avg("roc_auc").alias("mean_auc"), F.avg("average_precision").alias("mean_ap")
            )
            grid = self.spark.createDataFrame(
                [(i, s.learning_rate, s.max_depth, s.leaves, s.num_leaves) for i, s in enumerate(self.settings)],
                "grid_order int, learning_rate double, max_depth int, leaves int, num_leaves int",
            )
            # One row per setting: a global order over them is trivial.
            best = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("grid_order"))
            return grid.join(at_best, ["learning_rate", "max_depth", "leaves"], "left").withColumn("selected", F.row_number().over(best) == 1)

        return self._table(f"tuning_{'weighted' if weighted else 'plain'}", make)

    def selected_setting(self) -> model.Setting:
        row = self.tuning(True, "mean_ap").where("selected").first()
        return model.Setting(row.learning_rate, row.max_depth, row.num_leaves)

    def trees(self) -> list[Tree]:
        """The selected setting fitted on all labelled rows, kept as ``model``."""
        (trees,) = self.models([(_plain(self.selected_setting()), None, True)])
        self._table("model", lambda: model.tree_table(self.spark, trees))
        return trees

    def scored(self) -> DataFrame:
        """The training rows with their risk scores."""
        return self._table("scored", lambda: model.score_risk(self.training(), self.trees()))

    def shap_values(self) -> DataFrame:
        """Per scored row and feature: value, contribution, base value and
        the row's log-odds."""

        def make() -> DataFrame:
            keys = ["domain_code_original", "event_date"]
            wide = explain.contributions(self.scored(), self.trees(), [*keys, *FEATURES, "risk_score"])
            odds = F.log(F.col("risk_score") / (F.lit(1.0) - F.col("risk_score"))).alias("log_odds")
            return explain.long_form(wide, [*keys, "risk_score"]).select(
                *keys, "feature", "feature_value", "contribution", "base_value", odds
            )

        return self._table("shap_values", make)


_CURRENT: dict[str, tuple[tuple, TrainingRun]] = {}


def current_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The training run of the daily table as it stands.

    Jobs of one session share a run while the table holds the same rows. After
    any change the next job starts a new one.
    """
    daily = daily_history(spark, data_dir)
    rows = daily.agg(F.count("*"), F.sum(F.xxhash64(*daily.columns).cast("decimal(20,0)"))).first()
    state = (spark.sparkContext.applicationId, *rows)
    if _CURRENT.get(data_dir, (None,))[0] != state:
        _CURRENT[data_dir] = (state, TrainingRun(spark, daily, output_dir(spark, None, "modelling")))
    return _CURRENT[data_dir][1]


# ---------------------------------------------------------------- tuning


def tune_by_ap(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Class-weighted 5-fold search over the 8 settings, selected by mean AP."""
    run = run or current_run(spark, data_dir)
    return run.tuning(True, "mean_ap").orderBy("grid_order").select(
        "learning_rate", "max_depth", "num_leaves", "mean_auc", "mean_ap", "selected"
    )


def tune_by_auc(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Unweighted 5-fold search over the same settings, selected by mean AUC."""
    run = run or current_run(spark, data_dir)
    return run.tuning(False, "mean_auc").orderBy("grid_order").select(
        "learning_rate", "max_depth", "num_leaves", "mean_auc", "selected"
    )


def boosting_round_auc(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Validation AUC after each round per fold for the first setting, and the
    best round under the patience rule."""
    run = run or current_run(spark, data_dir)
    return run.round_series(True, run.settings[:1]).select(
        F.col("fold").cast("int").alias("fold"),
        F.col("round").cast("int").alias("round"),
        F.col("roc_auc").alias("val_auc"),
        F.col("best_round").cast("int").alias("best_round"),
    )


# ---------------------------------------------------------------- final model

PREDICTION_COLUMNS = [
    "domain_code", "count_views", "avg_views_past_3d", "threshold", "churn",
    "risk_score", "domain_code_original", "event_date", "predicted_churn",
]


def prediction_table(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The published table: features without calendar parts, the decoded
    domain, the rebuilt date, the risk score and the hard prediction."""
    rebuilt = F.make_date("event_date_year", "event_date_month", "event_date_day")
    return scored.select(
        F.col("domain_code").cast("long").alias("domain_code"),
        "count_views", "avg_views_past_3d", "threshold", F.col("churn").cast("int").alias("churn"),
        "risk_score", "domain_code_original", rebuilt.alias("event_date"),
        F.when(F.col("risk_score") >= threshold, 1).otherwise(0).cast("int").alias("predicted_churn"),
    )


def churn_model_job(
    spark: SparkSession, data_dir: str, run: TrainingRun | None = None, publish_as: str | None = None
) -> DataFrame:
    """Tune, fit, score, evaluate (in-sample), explain and publish.

    Writes under the run's folder: ``model``, ``tuning_weighted``,
    ``evaluation`` (AUC, AP, suggested threshold, all marked in-sample),
    ``confusion``, ``classification_report``, ``shap_values`` and the
    published ``predictions`` table, which accepts new columns. ``publish_as``
    names that table in Spark's catalog.
    """
    run = run or current_run(spark, data_dir)
    scored = run.scored()
    evals = scored.select(F.lit("in_sample").alias("evaluation"), F.col("risk_score"), F.col("churn"))
    valid = scores.valid_scores(evals, keep=["evaluation"])
    curve = reliable_checkpoint(scores.score_curve(valid, ["evaluation"]))
    thr = scores.best_f1_threshold(curve, evals, ["evaluation"])
    auc = scores.roc_auc(curve, ["evaluation"]).join(scores.average_precision(curve, ["evaluation"]), "evaluation")
    keep(spark, auc.join(thr, "evaluation"), f"{run.out}/evaluation")
    cm = scores.confusion_matrix(scores.apply_threshold(valid, thr, ["evaluation"]), ["evaluation"])
    keep(spark, cm, f"{run.out}/confusion")
    keep(spark, scores.classification_report(cm, ["evaluation"]), f"{run.out}/classification_report")
    run.shap_values()

    version = publish_table(spark, prediction_table(scored).select(*PREDICTION_COLUMNS), f"{run.out}/predictions", name=publish_as)
    return spark.read.parquet(version).select(*PREDICTION_COLUMNS)


def risk_watchlist(
    spark: SparkSession, data_dir: str, run: TrainingRun | None = None, publish_as: str | None = None
) -> DataFrame:
    """Domains ranked by the risk of their latest day, with the main reason.

    No day follows a domain's last one, so its outcome is open. The list is
    published under the run's folder as ``watchlist``, and in Spark's catalog
    as ``publish_as``.
    """
    run = run or current_run(spark, data_dir)
    newest = run.daily.agg(F.max("event_date")).first()[0]
    days = _with_features(churn.last_days(timeseries.fill_gaps(run.daily)), run.dictionary())
    scored = model.score_risk(days, run.trees())
    explained = explain.contributions(
        scored, run.trees(), ["domain_code_original", "event_date", "count_views", "risk_score"]
    )
    ranked = scores.ranked(explained, "risk_score", "domain_code_original", "risk_rank")
    table = ranked.select(
        F.col("domain_code_original").alias("domain_code"), "event_date", F.col("count_views").cast("long").alias("count_views"),
        F.datediff(F.lit(newest), "event_date").alias("days_silent"), "risk_score",
        F.when(F.col("risk_score") >= 0.5, 1).otherwise(0).cast("int").alias("predicted_churn"),
        "risk_rank", explain.top_feature().alias("top_feature"),
    )
    version = publish_table(spark, table, f"{run.out}/watchlist", name=publish_as)
    return spark.read.schema(table.schema).parquet(version)


# ---------------------------------------------------------------- explanations


def shap_values(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Per scored row and feature: value, contribution (log-odds), base
    value and the row's log-odds ``logit(risk_score)``."""
    return (run or current_run(spark, data_dir)).shap_values()


def shap_importance(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Features ranked by mean absolute contribution."""
    return explain.importance(shap_values(spark, data_dir, run))


def shap_summary(spark: SparkSession, data_dir: str, run: TrainingRun | None = None) -> DataFrame:
    """Contribution spread per feature and value decile (beeswarm data)."""
    return explain.summary(shap_values(spark, data_dir, run))


# ---------------------------------------------------------------- honest evaluation


def time_split_evaluation(
    spark: SparkSession, data_dir: str, cutoff: date | None = None, gap_days: int = 7, run: TrainingRun | None = None
) -> DataFrame:
    """Train before ``cutoff - gap_days``, test from ``cutoff`` on.

    The default cutoff is 28 days before the last labelled day. Training is
    class-weighted by the training rows' own balance; the setting is the one
    the class-weighted search selects. Both metrics are NULL when the test
    rows lack a class.
    """
    run = run or current_run(spark, data_dir)
    train = run.training()
    if cutoff is None:
        last = train.agg(F.max("event_date")).collect()[0][0]
        cutoff = last - timedelta(days=28)
    if isinstance(cutoff, datetime):
        cutoff = cutoff.date()
    before = train.where(F.col("event_date") < F.lit(cutoff - timedelta(days=gap_days)))
    after = train.where(F.col("event_date") >= F.lit(cutoff))
    chosen, balance = run.selected_setting(), features.class_balance(before).first()
    (trees,) = run.grow(before, [boosting.Fit(chosen.learning_rate, chosen.max_depth, chosen.leaves, None, balance.pos_weight)])
    scored = model.score_risk(after, trees).select(
        F.lit("time_split").alias("evaluation"), "risk_score", "churn"
    )
    curve = scores.score_curve(scores.valid_scores(scored, keep=["evaluation"]), ["evaluation"])
    metrics = scores.roc_auc(curve, ["evaluation"]).join(scores.average_precision(curve, ["evaluation"]), "evaluation")
    counts = after.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.count_if(F.col("churn") == 1).cast("long").alias("test_positives"),
    ).withColumn("evaluation", F.lit("time_split"))
    n_train = before.agg(F.count(F.lit(1)).cast("long").alias("train_rows")).withColumn("evaluation", F.lit("time_split"))
    both = (F.col("test_positives") > 0) & (F.col("test_positives") < F.col("test_rows"))
    return n_train.join(counts, "evaluation").join(metrics, "evaluation", "left").select(
        F.lit(cutoff).cast("date").alias("cutoff"), "train_rows", "test_rows", "test_positives",
        F.when(both, F.col("roc_auc")).alias("roc_auc"),
        F.when(both, F.col("average_precision")).alias("average_precision"),
    )


# ---------------------------------------------------------------- oracle SQL

_PARTS = (
    "CAST(year(event_date) AS INTEGER) AS event_date_year, "
    "CAST(month(event_date) AS INTEGER) AS event_date_month, "
    "CAST(day(event_date) AS INTEGER) AS event_date_day, "
    "CAST(isodow(event_date) - 1 AS INTEGER) AS event_date_dayofweek, "
    "CAST(quarter(event_date) AS INTEGER) AS event_date_quarter, "
    "CAST(CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS event_date_is_weekend"
)

CALENDAR_FEATURES_SQL = f"SELECT domain_code, count_views, {_PARTS} FROM daily_history"

DOMAIN_CODE_DICTIONARY_SQL = (
    f"WITH {LABELLED_CTE} SELECT domain_code AS domain_code_original, "
    "CAST(ROW_NUMBER() OVER (ORDER BY domain_code) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT domain_code FROM labelled)"
)

MODEL_FEATURES_SQL = (
    f"WITH {LABELLED_CTE}, dict AS (SELECT domain_code AS original, "
    "CAST(ROW_NUMBER() OVER (ORDER BY domain_code) - 1 AS BIGINT) AS code "
    "FROM (SELECT DISTINCT domain_code FROM labelled)) "
    "SELECT d.code AS domain_code, l.count_views, l.avg_views_past_3d, l.threshold, "
    f"{_PARTS.replace('event_date', 'l.event_date').replace('AS l.event_date_', 'AS event_date_')}, "
    "l.churn FROM labelled l JOIN dict d ON d.original = l.domain_code"
)

DECODE_LABELS_SQL = MODEL_FEATURES_SQL.replace("l.churn FROM", "l.churn, d.original AS domain_code_original FROM")

_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {str(c in features.FUTURE_COLUMNS).lower()} AS uses_future, "
    f"CAST({c} AS DOUBLE) AS value, churn FROM coded"
    for c in [*FEATURES, *features.FUTURE_COLUMNS]
)
FEATURE_LEAKAGE_REPORT_SQL = (
    f"WITH {LABELLED_CTE}, coded AS (SELECT labelled.* REPLACE "
    f"(DENSE_RANK() OVER (ORDER BY domain_code) - 1 AS domain_code), {_PARTS} FROM labelled), "
    f"long AS ({_BY_COLUMN}), points AS (SELECT feature, uses_future, value, "
    "COUNT(*) FILTER (WHERE churn = 1) AS pos, COUNT(*) FILTER (WHERE churn = 0) AS neg "
    "FROM long WHERE value IS NOT NULL GROUP BY ALL), "
    "below AS (SELECT *, SUM(neg) OVER (PARTITION BY feature ORDER BY value) - neg / 2.0 AS lower FROM points), "
    "areas AS (SELECT feature, uses_future, CAST(SUM(pos + neg) AS BIGINT) AS row_count, "
    "SUM(CAST(pos * lower AS DOUBLE)) / NULLIF(CAST(SUM(pos) AS DOUBLE) * SUM(neg), 0) AS roc_auc FROM below GROUP BY ALL) "
    "SELECT *, ABS(2 * roc_auc - 1) AS separation FROM areas"
)

CLASS_BALANCE_SQL = (
    f"WITH {LABELLED_CTE} SELECT CAST(SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos, "
    "CAST(SUM(CASE WHEN churn = 0 THEN 1 ELSE 0 END) AS BIGINT) AS neg, "
    "SUM(CASE WHEN churn = 0 THEN 1 ELSE 0 END) / CAST(GREATEST(SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END), 1) "
    "AS DOUBLE) AS pos_weight FROM labelled"
)
