"""Labelling jobs: spans, gaps, padding, churn labels, retention and reports.

``churn_labels`` and its inputs follow the gold chain of the pipeline:
daily -> padded -> labelled -> retention. Jobs that the pipeline keeps as
tables (padded, labelled, retention) replace them under the output folder and
return the stored rows, which cuts the lineage for the steps after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import churn, reports, timeseries
from viewpulse.plans.common import daily_history, keep, output_dir

LABEL_COLUMNS = [
    "domain_code", "event_date", "count_views", "avg_views_past_3d",
    *[f"views_plus_{i}" for i in range(1, 8)],
    "min_views_future", "threshold", "churn",
]


def domain_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day with a row per domain."""
    return timeseries.entity_span(daily_history(spark, data_dir))


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows more than one day after the domain's previous row."""
    return timeseries.find_gaps(daily_history(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each domain's span, inclusive."""
    return timeseries.date_spine(daily_history(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Padded daily table, replaced under ``out_dir/padded``."""
    padded = timeseries.fill_gaps(daily_history(spark, data_dir))
    path = f"{output_dir(spark, out_dir, 'fill_gaps')}/padded"
    return keep(spark, padded, path)


def missing_dates_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain with padded days: their number and sorted dates."""
    padded = timeseries.fill_gaps(daily_history(spark, data_dir))
    return timeseries.missing_dates_summary(padded)


def labelled_rows(daily: DataFrame, full_windows: bool = False) -> DataFrame:
    """Pad a daily table and label churn: the gold chain without storage."""
    return churn.label_churn(timeseries.fill_gaps(daily), full_windows=full_windows)


def churn_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn labels per domain-day, replaced under ``out_dir/labelled``."""
    labelled = labelled_rows(daily_history(spark, data_dir))
    path = f"{output_dir(spark, out_dir, 'churn_labels')}/labelled"
    return keep(spark, labelled, path).select(*LABEL_COLUMNS)


def churn_labels_full_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels only where all 3 past and all 7 future days exist."""
    return labelled_rows(daily_history(spark, data_dir), full_windows=True)


def domain_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain: labelled and flagged days, and the longest flagged run."""
    return reports.churn_history(labelled_rows(daily_history(spark, data_dir)))


def monthly_domain_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: domains active, new, returning and lost for good or a while."""
    return reports.monthly_movement(daily_history(spark, data_dir))


def churn_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retention view (labelled rows with join date), replaced under
    ``out_dir/retention``."""
    retention = churn.churn_retention(labelled_rows(daily_history(spark, data_dir)))
    path = f"{output_dir(spark, out_dir, 'churn_retention')}/retention"
    return keep(spark, retention, path)


def _retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_retention(labelled_rows(daily_history(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly join cohorts by weeks since joining: share with a non-churn day."""
    return reports.cohort_retention(_retention(spark, data_dir))


def churn_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains labelled, of those active, of those flagged within 90 days."""
    return reports.churn_funnel(_retention(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled domain-days flagged per calendar week."""
    return reports.churn_rate(_retention(spark, data_dir))


def churn_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled domain-days flagged per weekday."""
    return reports.churn_rate_by_weekday(_retention(spark, data_dir))


# ---------------------------------------------------------------- oracle SQL

_SPAN = (
    "span AS (SELECT domain_code, MIN(event_date) AS start_date, MAX(event_date) AS end_date "
    "FROM daily_history GROUP BY domain_code)"
)

DOMAIN_SPAN_SQL = (
    "SELECT domain_code, MIN(event_date) AS start_date, MAX(event_date) AS end_date "
    "FROM daily_history GROUP BY domain_code"
)

FIND_GAPS_SQL = (
    "WITH p AS (SELECT domain_code, event_date, count_views, LAG(event_date) OVER "
    "(PARTITION BY domain_code ORDER BY event_date) AS prev_date FROM daily_history) "
    "SELECT domain_code, event_date, count_views, prev_date, "
    "CAST(date_diff('day', prev_date, event_date) AS INTEGER) AS gap_days FROM p "
    "WHERE prev_date IS NOT NULL AND date_diff('day', prev_date, event_date) > 1"
)

_SPINE = (
    f"{_SPAN}, spine AS (SELECT domain_code, CAST(UNNEST(generate_series(CAST(start_date AS TIMESTAMP), "
    "CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date FROM span)"
)

DATE_SPINE_SQL = f"WITH {_SPINE} SELECT domain_code, event_date FROM spine"

_PADDED = (
    f"{_SPINE}, padded AS (SELECT s.domain_code, s.event_date, "
    "CAST(COALESCE(d.count_views, 0) AS BIGINT) AS count_views, d.count_views IS NULL AS is_missing "
    "FROM spine s LEFT JOIN daily_history d "
    "ON d.domain_code = s.domain_code AND d.event_date = s.event_date)"
)

FILL_GAPS_SQL = f"WITH {_PADDED} SELECT domain_code, event_date, count_views, is_missing FROM padded"

MISSING_DATES_SUMMARY_SQL = (
    f"WITH {_PADDED} SELECT domain_code, CAST(COUNT(*) AS BIGINT) AS missing_count, "
    "list_sort(list(DISTINCT strftime(event_date, '%Y-%m-%d'))) AS missing_dates "
    "FROM padded WHERE is_missing GROUP BY domain_code"
)

_WINDOWED = (
    f"{_PADDED}, win AS (SELECT domain_code, event_date, count_views, "
    "AVG(count_views) OVER (PARTITION BY domain_code ORDER BY event_date "
    "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_views_past_3d, "
    "COUNT(*) OVER (PARTITION BY domain_code ORDER BY event_date "
    "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n_past, "
    + ", ".join(
        f"LEAD(count_views, {i}) OVER (PARTITION BY domain_code ORDER BY event_date) AS views_plus_{i}"
        for i in range(1, 8)
    )
    + ", MIN(count_views) OVER (PARTITION BY domain_code ORDER BY event_date "
    "ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS min_views_future FROM padded)"
)

_LABEL_SELECT = (
    "SELECT domain_code, event_date, count_views, avg_views_past_3d, "
    + ", ".join(f"views_plus_{i}" for i in range(1, 8))
    + ", min_views_future, avg_views_past_3d * CAST(0.3 AS DOUBLE) AS threshold, "
    "CAST(CASE WHEN min_views_future <= avg_views_past_3d * CAST(0.3 AS DOUBLE) THEN 1 ELSE 0 END "
    "AS INTEGER) AS churn FROM win WHERE avg_views_past_3d IS NOT NULL AND min_views_future IS NOT NULL"
)

CHURN_LABELS_SQL = f"WITH {_WINDOWED} {_LABEL_SELECT}"

CHURN_LABELS_FULL_WINDOWS_SQL = (
    f"WITH {_WINDOWED} {_LABEL_SELECT} AND n_past = 3 AND views_plus_7 IS NOT NULL"
)

_LABELLED = f"{_WINDOWED}, labelled AS ({_LABEL_SELECT})"

_RETENTION = (
    f"{_LABELLED}, retention AS (SELECT domain_code, event_date, count_views, churn, "
    "MIN(event_date) OVER (PARTITION BY domain_code) AS join_date FROM labelled)"
)

CHURN_RETENTION_SQL = (
    f"WITH {_RETENTION} SELECT domain_code, event_date, count_views, churn, join_date FROM retention"
)

COHORT_RETENTION_SQL = (
    f"WITH {_RETENTION}, r AS (SELECT domain_code, CAST(date_trunc('week', join_date) AS DATE) AS cohort_week, "
    "CAST(date_diff('day', CAST(date_trunc('week', join_date) AS DATE), "
    "CAST(date_trunc('week', event_date) AS DATE)) / 7 AS INTEGER) AS weeks_since, churn FROM retention), "
    "sizes AS (SELECT cohort_week, COUNT(DISTINCT domain_code) AS cohort_size FROM r GROUP BY cohort_week) "
    "SELECT r.cohort_week, r.weeks_since, CAST(s.cohort_size AS BIGINT) AS cohort_size, "
    "CAST(COUNT(DISTINCT CASE WHEN r.churn = 0 THEN r.domain_code END) AS BIGINT) AS retained, "
    "COUNT(DISTINCT CASE WHEN r.churn = 0 THEN r.domain_code END) / CAST(s.cohort_size AS DOUBLE) "
    "AS retention_rate FROM r JOIN sizes s ON s.cohort_week = r.cohort_week "
    "GROUP BY r.cohort_week, r.weeks_since, s.cohort_size"
)

CHURN_FUNNEL_SQL = (
    f"WITH {_RETENTION}, d AS (SELECT domain_code, "
    "MAX(CASE WHEN count_views > 0 THEN 1 ELSE 0 END) AS active, "
    "MAX(CASE WHEN churn = 1 AND event_date < join_date + INTERVAL 90 DAY THEN 1 ELSE 0 END) AS flagged "
    "FROM retention GROUP BY domain_code), "
    "c AS (SELECT COUNT(*) AS labelled, COALESCE(SUM(active), 0) AS active, "
    "COALESCE(SUM(active * flagged), 0) AS flagged FROM d) "
    "SELECT 'labelled' AS stage, 1 AS stage_order, CAST(labelled AS BIGINT) AS domains, "
    "1.0::DOUBLE AS share_of_previous FROM c "
    "UNION ALL SELECT 'active', 2, CAST(active AS BIGINT), "
    "CASE WHEN labelled = 0 THEN NULL ELSE active / CAST(labelled AS DOUBLE) END FROM c "
    "UNION ALL SELECT 'flagged_90d', 3, CAST(flagged AS BIGINT), "
    "CASE WHEN active = 0 THEN NULL ELSE flagged / CAST(active AS DOUBLE) END FROM c"
)

CHURN_RATE_SQL = (
    f"WITH {_RETENTION} SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, "
    "CAST(COUNT(*) AS BIGINT) AS labelled_rows, "
    "CAST(SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_rows, "
    "SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) / CAST(COUNT(*) AS DOUBLE) AS churn_rate "
    "FROM retention GROUP BY 1"
)

CHURN_RATE_BY_WEEKDAY_SQL = (
    f"WITH {_RETENTION} SELECT CAST(isodow(event_date) - 1 AS INTEGER) AS weekday, "
    "CAST(COUNT(*) AS BIGINT) AS labelled_rows, "
    "CAST(SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_rows, "
    "SUM(CASE WHEN churn = 1 THEN 1 ELSE 0 END) / CAST(COUNT(*) AS DOUBLE) AS churn_rate "
    "FROM retention GROUP BY 1"
)

# Shared with the feature jobs, which start from the labelled rows.
LABELLED_CTE = _LABELLED

DOMAIN_CHURN_HISTORY_SQL = (
    f"WITH {LABELLED_CTE}, flagged AS (SELECT domain_code, event_date - CAST(ROW_NUMBER() OVER "
    "(PARTITION BY domain_code ORDER BY event_date) AS INTEGER) AS run FROM labelled WHERE churn = 1), "
    "runs AS (SELECT domain_code, COUNT(*) AS n FROM flagged GROUP BY domain_code, run), "
    "longest AS (SELECT domain_code, MAX(n) AS n FROM runs GROUP BY domain_code) "
    "SELECT domain_code, COUNT(*) AS labelled_days, COUNT(*) FILTER (WHERE churn = 1) AS flagged_days, "
    "CAST(COALESCE(MAX(longest.n), 0) AS INTEGER) AS longest_flagged_run "
    "FROM labelled LEFT JOIN longest USING (domain_code) GROUP BY domain_code"
)

MONTHLY_DOMAIN_MOVEMENT_SQL = """
WITH active AS (SELECT DISTINCT domain_code, CAST(date_trunc('month', event_date) AS DATE) AS m
                FROM daily_history WHERE count_views > 0),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(event_date)), date_trunc('month', MAX(event_date)),
                                              INTERVAL 1 MONTH)) AS DATE) AS m FROM daily_history),
counts AS (
  SELECT months.m,
    (SELECT COUNT(*) FROM active a WHERE a.m = months.m) AS active_domains,
    (SELECT COUNT(*) FROM active a WHERE a.m = months.m AND NOT EXISTS (
       SELECT 1 FROM active b WHERE b.domain_code = a.domain_code AND b.m < a.m)) AS new_domains,
    (SELECT COUNT(*) FROM active a WHERE a.m = months.m - INTERVAL 1 MONTH AND NOT EXISTS (
       SELECT 1 FROM active b WHERE b.domain_code = a.domain_code AND b.m = a.m + INTERVAL 1 MONTH)) AS lost_domains
  FROM months),
steps AS (SELECT *, LAG(active_domains) OVER (ORDER BY m) AS before FROM counts)
SELECT m AS month_start, active_domains, new_domains,
  CAST(active_domains - COALESCE(before, 0) + lost_domains - new_domains AS BIGINT) AS returning_domains,
  lost_domains, lost_domains / CAST(NULLIF(before, 0) AS DOUBLE) AS churn_rate
FROM steps
"""
