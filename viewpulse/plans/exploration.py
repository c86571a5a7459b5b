"""Exploration jobs over the daily table: KPIs, shares, streaks and quirks.

Each job reads ``daily_history`` from ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
a view named ``daily_history``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import anomalies, kpis, timeseries
from viewpulse.plans.common import daily_history

# ---------------------------------------------------------------- KPIs


def daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views of all domains per day (DAU as a sum of views)."""
    return kpis.daily_views(daily_history(spark, data_dir))


def weekly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views per Monday-based calendar week (WAU as a sum of views)."""
    return kpis.weekly_views(daily_history(spark, data_dir))


def monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views per calendar month (MAU as a sum of views)."""
    return kpis.monthly_views(daily_history(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily row: active flag, zero-row group and streak length."""
    return kpis.activity_streaks(daily_history(spark, data_dir))


def activity_streaks_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact streaks of consecutive active days over the padded series."""
    padded = timeseries.fill_gaps(daily_history(spark, data_dir))
    return kpis.padded_streaks(padded)


def streak_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and approximate lower-median streak length per day."""
    return kpis.streak_stats(kpis.activity_streaks(daily_history(spark, data_dir)))


def daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each domain's share of the day's total views."""
    return kpis.daily_share(daily_history(spark, data_dir))


def content_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day HHI of views across domains and diversity = 1 - HHI."""
    return kpis.content_diversity(daily_history(spark, data_dir))


def views_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views of a domain-day row per weekday, Monday first."""
    return kpis.views_by_weekday(daily_history(spark, data_dir))


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: DAU, WAU, MAU views, streak mean and median, HHI, diversity."""
    return kpis.engagement_kpis(daily_history(spark, data_dir))


# ---------------------------------------------------------------- quirks


def _day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_views(daily_history(spark, data_dir))


def zero_view_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose total over all domains is zero."""
    return anomalies.zero_days(_day_totals(spark, data_dir), "DAU_views")


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last day total with no data at all."""
    return anomalies.missing_days(_day_totals(spark, data_dir))


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days above mean + 3 sample standard deviations of day totals."""
    return anomalies.spike_days(_day_totals(spark, data_dir), "DAU_views")


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day total per weekday (Monday = 0)."""
    return anomalies.weekday_seasonality(_day_totals(spark, data_dir), "DAU_views")


def domain_zero_view_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, daily rows with zero views."""
    return anomalies.zero_days(daily_history(spark, data_dir), "count_views", by=["domain_code"])


def domain_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, days inside its span without a row."""
    return anomalies.missing_days(daily_history(spark, data_dir), by=["domain_code"])


def domain_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, days above that domain's mean + 3 sample deviations."""
    return anomalies.spike_days(daily_history(spark, data_dir), "count_views", by=["domain_code"])


def domain_weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, mean daily views per weekday."""
    return anomalies.weekday_seasonality(
        daily_history(spark, data_dir), "count_views", by=["domain_code"], name="avg_views"
    )


def data_quirks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All day-total quirks: zero days, missing days and spikes."""
    return anomalies.quirks_report(_day_totals(spark, data_dir), "DAU_views")


def domain_trend(spark: SparkSession, data_dir: str, domain: str = "qv") -> DataFrame:
    """One domain's daily views in date order, for a trend chart."""
    return timeseries.entity_trend(daily_history(spark, data_dir), domain)


def daily_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows against distinct (domain, date) pairs."""
    return timeseries.key_check(daily_history(spark, data_dir))


# ---------------------------------------------------------------- oracle SQL

_DAY_TOTALS = (
    "day_totals AS (SELECT event_date, CAST(SUM(count_views) AS BIGINT) AS DAU_views "
    "FROM daily_history GROUP BY event_date)"
)

DAILY_VIEWS_SQL = (
    "SELECT event_date, CAST(SUM(count_views) AS BIGINT) AS DAU_views "
    "FROM daily_history GROUP BY event_date"
)

WEEKLY_VIEWS_SQL = (
    "SELECT CAST(date_trunc('week', event_date) AS TIMESTAMP) AS week_start, "
    "CAST(SUM(count_views) AS BIGINT) AS WAU_views FROM daily_history GROUP BY 1"
)

MONTHLY_VIEWS_SQL = (
    "SELECT CAST(date_trunc('month', event_date) AS TIMESTAMP) AS month_start, "
    "CAST(SUM(count_views) AS BIGINT) AS MAU_views FROM daily_history GROUP BY 1"
)

ZERO_VIEW_DAYS_SQL = (
    "SELECT event_date FROM daily_history GROUP BY event_date HAVING SUM(count_views) = 0"
)

MISSING_DAYS_SQL = (
    "WITH span AS (SELECT MIN(event_date) AS lo, MAX(event_date) AS hi FROM daily_history), "
    "cal AS (SELECT CAST(UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS DATE) AS event_date FROM span WHERE lo IS NOT NULL) "
    "SELECT c.event_date FROM cal c WHERE NOT EXISTS "
    "(SELECT 1 FROM daily_history d WHERE d.event_date = c.event_date)"
)

SPIKE_DAYS_SQL = (
    f"WITH {_DAY_TOTALS}, "
    "lim AS (SELECT AVG(DAU_views) + 3 * STDDEV_SAMP(DAU_views) AS spike_limit FROM day_totals) "
    "SELECT t.event_date, t.DAU_views, l.spike_limit FROM day_totals t, lim l "
    "WHERE l.spike_limit IS NOT NULL AND t.DAU_views > l.spike_limit"
)

WEEKDAY_SEASONALITY_SQL = (
    f"WITH {_DAY_TOTALS} "
    "SELECT CAST(isodow(event_date) - 1 AS INTEGER) AS weekday, AVG(DAU_views) AS avg_day_views "
    "FROM day_totals GROUP BY 1"
)

DOMAIN_ZERO_VIEW_DAYS_SQL = (
    "SELECT domain_code, event_date FROM daily_history WHERE count_views = 0"
)

_DOMAIN_SPINE = (
    "span AS (SELECT domain_code, MIN(event_date) AS lo, MAX(event_date) AS hi "
    "FROM daily_history GROUP BY domain_code), "
    "spine AS (SELECT domain_code, CAST(UNNEST(generate_series(CAST(lo AS TIMESTAMP), "
    "CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date FROM span)"
)

DOMAIN_MISSING_DAYS_SQL = (
    f"WITH {_DOMAIN_SPINE} "
    "SELECT s.domain_code, s.event_date FROM spine s WHERE NOT EXISTS (SELECT 1 FROM daily_history d "
    "WHERE d.domain_code = s.domain_code AND d.event_date = s.event_date)"
)

DOMAIN_SPIKE_DAYS_SQL = (
    "WITH lim AS (SELECT domain_code, AVG(count_views) + 3 * STDDEV_SAMP(count_views) AS spike_limit "
    "FROM daily_history GROUP BY domain_code) "
    "SELECT d.domain_code, d.event_date, d.count_views, l.spike_limit FROM daily_history d "
    "JOIN lim l ON d.domain_code = l.domain_code "
    "WHERE l.spike_limit IS NOT NULL AND d.count_views > l.spike_limit"
)

DOMAIN_WEEKDAY_SEASONALITY_SQL = (
    "SELECT domain_code, CAST(isodow(event_date) - 1 AS INTEGER) AS weekday, "
    "AVG(count_views) AS avg_views FROM daily_history GROUP BY 1, 2"
)

DATA_QUIRKS_REPORT_SQL = (
    f"WITH {_DAY_TOTALS}, "
    "lim AS (SELECT AVG(DAU_views) + 3 * STDDEV_SAMP(DAU_views) AS spike_limit FROM day_totals), "
    "span AS (SELECT MIN(event_date) AS lo, MAX(event_date) AS hi FROM day_totals), "
    "cal AS (SELECT CAST(UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS DATE) AS event_date FROM span WHERE lo IS NOT NULL) "
    "SELECT 'sparsity_zero_views' AS quirk, event_date, DAU_views FROM day_totals WHERE DAU_views = 0 "
    "UNION ALL SELECT 'sparsity_missing_days', c.event_date, CAST(NULL AS BIGINT) FROM cal c "
    "WHERE NOT EXISTS (SELECT 1 FROM day_totals t WHERE t.event_date = c.event_date) "
    "UNION ALL SELECT 'spikes', t.event_date, t.DAU_views FROM day_totals t, lim l "
    "WHERE l.spike_limit IS NOT NULL AND t.DAU_views > l.spike_limit"
)

DAILY_SHARE_SQL = (
    "WITH t AS (SELECT event_date, SUM(count_views) AS tot FROM daily_history GROUP BY event_date) "
    "SELECT d.domain_code, d.event_date, d.count_views, CAST(t.tot AS BIGINT) AS total_views, "
    "CASE WHEN t.tot = 0 THEN NULL ELSE d.count_views / CAST(t.tot AS DOUBLE) END AS p_d "
    "FROM daily_history d JOIN t ON d.event_date = t.event_date"
)

CONTENT_DIVERSITY_SQL = (
    f"WITH share AS ({DAILY_SHARE_SQL}) "
    "SELECT event_date, SUM(p_d * p_d) AS HHI, 1 - SUM(p_d * p_d) AS diversity "
    "FROM share GROUP BY event_date"
)

VIEWS_BY_WEEKDAY_SQL = (
    "SELECT CAST(isodow(event_date) - 1 AS INTEGER) AS weekday, dayname(event_date) AS day_name, "
    "AVG(count_views) AS avg_views FROM daily_history GROUP BY 1, 2"
)

ACTIVITY_STREAKS_SQL = (
    "WITH g AS (SELECT domain_code, event_date, count_views, "
    "SUM(CASE WHEN count_views = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY domain_code "
    "ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_group "
    "FROM daily_history) "
    "SELECT domain_code, event_date, count_views, "
    "CAST(CASE WHEN count_views > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_active, "
    "CAST(streak_group AS BIGINT) AS streak_group, "
    "CAST(CASE WHEN count_views > 0 THEN ROW_NUMBER() OVER (PARTITION BY domain_code, streak_group "
    "ORDER BY event_date) ELSE 0 END AS INTEGER) AS streak_len FROM g"
)

_PADDED = (
    f"{_DOMAIN_SPINE}, "
    "padded AS (SELECT s.domain_code, s.event_date, CAST(COALESCE(d.count_views, 0) AS BIGINT) "
    "AS count_views, d.count_views IS NULL AS is_missing FROM spine s LEFT JOIN daily_history d "
    "ON d.domain_code = s.domain_code AND d.event_date = s.event_date)"
)

ACTIVITY_STREAKS_PADDED_SQL = (
    f"WITH {_PADDED}, "
    "idle AS (SELECT *, MAX(CASE WHEN count_views <= 0 THEN event_date END) OVER (PARTITION BY "
    "domain_code ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_idle, "
    "MIN(event_date) OVER (PARTITION BY domain_code) AS first_day FROM padded) "
    "SELECT domain_code, event_date, count_views, is_missing, "
    "CAST(CASE WHEN count_views > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_active, "
    "CAST(CASE WHEN count_views > 0 THEN date_diff('day', COALESCE(last_idle, first_day - 1), "
    "event_date) ELSE 0 END AS INTEGER) AS streak_len FROM idle"
)

STREAK_STATS_SQL = (
    f"WITH st AS ({ACTIVITY_STREAKS_SQL}) "
    "SELECT event_date, AVG(streak_len) AS avg_streak, "
    "CAST(quantile_disc(streak_len, 0.5) AS INTEGER) AS median_streak FROM st GROUP BY event_date"
)

ENGAGEMENT_KPIS_SQL = (
    f"WITH {_DAY_TOTALS}, st AS ({ACTIVITY_STREAKS_SQL}), "
    "ss AS (SELECT event_date, AVG(streak_len) AS avg_streak, "
    "CAST(quantile_disc(streak_len, 0.5) AS INTEGER) AS median_streak FROM st GROUP BY event_date), "
    f"cd AS ({CONTENT_DIVERSITY_SQL}), "
    "wk AS (SELECT date_trunc('week', event_date) AS w, CAST(SUM(count_views) AS BIGINT) AS WAU_views "
    "FROM daily_history GROUP BY 1), "
    "mo AS (SELECT date_trunc('month', event_date) AS m, CAST(SUM(count_views) AS BIGINT) AS MAU_views "
    "FROM daily_history GROUP BY 1) "
    "SELECT t.event_date, t.DAU_views, wk.WAU_views, mo.MAU_views, ss.avg_streak, ss.median_streak, "
    "cd.HHI, cd.diversity FROM day_totals t "
    "JOIN wk ON wk.w = date_trunc('week', t.event_date) "
    "JOIN mo ON mo.m = date_trunc('month', t.event_date) "
    "JOIN ss ON ss.event_date = t.event_date JOIN cd ON cd.event_date = t.event_date"
)

DOMAIN_TREND_SQL = (
    "SELECT event_date, count_views FROM daily_history WHERE domain_code = 'qv' ORDER BY event_date"
)

DAILY_KEY_CHECK_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS row_count, "
    "CAST((SELECT COUNT(*) FROM (SELECT DISTINCT domain_code, event_date FROM daily_history)) AS BIGINT) "
    "AS distinct_keys, "
    "CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT domain_code, event_date FROM daily_history)) "
    "AS BIGINT) AS duplicate_rows FROM daily_history"
)

