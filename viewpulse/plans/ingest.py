"""Log-line jobs over a table of landed lines: parsing, routing and checks.

``log_lines`` holds one row per line of every landed file (``source_path``,
``value``, ``arrived_at``). These batch jobs read it directly; the streaming
jobs in :mod:`viewpulse.streaming.jobs` read the files themselves and give
the same rows. The ``*_SQL`` constants state the results over a view named
``log_lines`` (and ``daily_history`` for the merge).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import parsing, quality, timeseries
from viewpulse.plans import labelling
from viewpulse.plans.common import daily_history, keep, log_lines, output_dir
from viewpulse.sources.logs import bronze_from_lines
from viewpulse.sources.tables import read_table, replace_table

# Run id stamped by batch backfills unless the caller passes one.
BACKFILL_RUN_ID = "backfill"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_from_lines(log_lines(spark, data_dir))


def parsed_rows(spark: SparkSession, data_dir: str, run_id: str = BACKFILL_RUN_ID) -> DataFrame:
    return parsing.parse_log_lines(_bronze(spark, data_dir), run_id)


def parse_log_lines(spark: SparkSession, data_dir: str, run_id: str = BACKFILL_RUN_ID) -> DataFrame:
    """Domain code, view count and event time of every kept bronze line."""
    return parsed_rows(spark, data_dir, run_id).select(
        "domain_code", "count_views", "file_path", "event_timestamp", "event_date", "run_id"
    )


def strict_line_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze line once: clean (NULL reason) or with its first failure."""
    return parsing.strict_line_routing(_bronze(spark, data_dir))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of the four quality rules over all parsed rows."""
    return quality.expectation_metrics(parsed_rows(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: event hour, arrival, delay, lateness and lines."""
    # Aggregation only, no per-line parsing: read the lines as they lie.
    return quality.late_file_report(read_table(spark, data_dir, "log_lines"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that were delivered again, and the views counted twice for them."""
    return quality.redelivered_files(read_table(spark, data_dir, "log_lines"), clean_rows(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str, run_id: str = BACKFILL_RUN_ID) -> DataFrame:
    """Parsed rows passing the quality rules (batch backfill of silver)."""
    return quality.clean_rows(parsed_rows(spark, data_dir, run_id)).select(*parsing.PARSED_COLUMNS)


def quarantine_rows(spark: SparkSession, data_dir: str, run_id: str = BACKFILL_RUN_ID) -> DataFrame:
    """Parsed rows failing a rule, with the first failing reason."""
    rows = quality.quarantine_rows(parsed_rows(spark, data_dir, run_id))
    return rows.select(*parsing.PARSED_COLUMNS, "dq_reason")


def daily_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total views per domain and day from all clean rows; the daily table
    is replaced under ``out_dir/daily``, partitioned by event date."""
    daily = timeseries.daily_rollup(clean_rows(spark, data_dir))
    path = f"{output_dir(spark, out_dir, 'daily_rollup')}/daily"
    version = replace_table(daily, path, partition_by=["event_date"])
    return spark.read.schema(daily.schema).parquet(version).select("domain_code", "event_date", "count_views")


def quality_report(
    spark: SparkSession, data_dir: str, run_id: str = BACKFILL_RUN_ID, now: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One report row with the clean row count as JSON, run id and time.

    The row is kept under ``out_dir/dq_reports``, once per run: repeating a
    run replaces its row.
    """
    now = now or datetime.now(timezone.utc)
    report = quality.quality_report(clean_rows(spark, data_dir, run_id), run_id, now)
    return keep(spark, report, f"{output_dir(spark, out_dir, 'quality_report')}/dq_reports/run={run_id}")


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per event date and routing reason, clean and lost lines
    included, with each reason's share of the day: a data-quality trend."""
    return quality.reason_summary(parsing.strict_line_routing(_bronze(spark, data_dir)))


def daily_history_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing daily table plus the rollup of all landed lines (batch)."""
    rolled = timeseries.daily_rollup(clean_rows(spark, data_dir))
    return timeseries.merge_daily(daily_history(spark, data_dir), rolled)


# ---------------------------------------------------------------- oracle SQL

_BRONZE = (
    "bronze AS (SELECT value, source_path AS file_path FROM log_lines "
    "WHERE NOT starts_with(value, '\"\"'))"
)

_TIME = (
    "CASE WHEN regexp_matches(file_path, 'projectviews-[0-9]{8}-[0-9]{6}') "
    "AND CAST(substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 2), 5, 2) AS INTEGER) < 60 "
    "THEN try_strptime("
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 1), 1, 4) || '-' || "
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 1), 5, 2) || '-' || "
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 1), 7, 2) || ' ' || "
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 2), 1, 2) || ':' || "
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 2), 3, 2) || ':' || "
    "substr(regexp_extract(file_path, 'projectviews-([0-9]{8})-([0-9]{6})', 2), 5, 2), "
    "'%Y-%m-%d %H:%M:%S') END"
)

_COUNT = (
    "CASE WHEN regexp_full_match(regexp_extract(value, '^([^ ]*) ([^ ]*) ([^ ]*) ', 3), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_extract(value, '^([^ ]*) ([^ ]*) ([^ ]*) ', 3) AS BIGINT) END"
)

_PARSED = (
    f"{_BRONZE}, split AS (SELECT value, file_path, regexp_matches(value, '^[^ ]* [^ ]* [^ ]* ') AS whole, "
    f"{_TIME} AS event_timestamp FROM bronze), "
    "parsed AS (SELECT value, CASE WHEN whole THEN regexp_extract(value, '^([^ ]*) ', 1) END AS domain_code, "
    f"CASE WHEN whole THEN {_COUNT} END AS count_views, file_path, event_timestamp, "
    "CAST(event_timestamp AS DATE) AS event_date, whole FROM split)"
)

PARSE_LOG_LINES_SQL = (
    f"WITH {_PARSED} SELECT domain_code, count_views, file_path, event_timestamp, event_date, "
    f"'{BACKFILL_RUN_ID}' AS run_id FROM parsed WHERE whole"
)

_VALID_DOMAIN = "regexp_full_match(domain_code, '[a-z]+(\\.[a-z]+)*')"

STRICT_LINE_ROUTING_SQL = (
    f"WITH {_PARSED} SELECT value, domain_code, count_views, file_path, event_timestamp, event_date, "
    "CASE WHEN NOT whole THEN 'malformed_line' WHEN domain_code IS NULL THEN 'null_domain' "
    f"WHEN NOT {_VALID_DOMAIN} THEN 'invalid_domain' WHEN count_views < 0 THEN 'negative_views' "
    "WHEN count_views IS NULL THEN 'null_views' WHEN event_timestamp IS NULL THEN 'null_timestamp' "
    "END AS dq_reason FROM parsed"
)

EXPECTATION_METRICS_SQL = (
    f"WITH {_PARSED}, p AS (SELECT * FROM parsed WHERE whole) "
    f"SELECT 'valid_domain' AS rule, CAST(COUNT(*) FILTER (WHERE {_VALID_DOMAIN}) AS BIGINT) AS passed, "
    f"CAST(COUNT(*) - COUNT(*) FILTER (WHERE {_VALID_DOMAIN}) AS BIGINT) AS failed FROM p "
    "UNION ALL SELECT 'positive_views', CAST(COUNT(*) FILTER (WHERE count_views >= 0) AS BIGINT), "
    "CAST(COUNT(*) - COUNT(*) FILTER (WHERE count_views >= 0) AS BIGINT) FROM p "
    "UNION ALL SELECT 'not_null_domain', CAST(COUNT(domain_code) AS BIGINT), "
    "CAST(COUNT(*) - COUNT(domain_code) AS BIGINT) FROM p "
    "UNION ALL SELECT 'not_null_timestamp', CAST(COUNT(event_timestamp) AS BIGINT), "
    "CAST(COUNT(*) - COUNT(event_timestamp) AS BIGINT) FROM p"
)

LATE_FILE_REPORT_SQL = (
    "WITH files AS (SELECT source_path AS file_path, CAST(MAX(arrived_at) AS TIMESTAMP) AS arrived_at, "
    "COUNT(*) AS line_count FROM log_lines GROUP BY source_path), "
    f"t AS (SELECT file_path, arrived_at, line_count, {_TIME} AS event_timestamp FROM files) "
    "SELECT file_path AS source_path, event_timestamp, arrived_at, "
    "(epoch_us(arrived_at) - epoch_us(event_timestamp)) / 3.6e9 AS delay_hours, "
    "(epoch_us(arrived_at) - epoch_us(event_timestamp)) / 3.6e9 > 25 AS is_late, "
    "CAST(line_count AS BIGINT) AS line_count FROM t"
)

_CLEAN = (
    f"{_PARSED}, clean AS (SELECT domain_code, count_views, file_path, event_timestamp, event_date "
    f"FROM parsed WHERE whole AND {_VALID_DOMAIN} AND count_views >= 0 AND event_timestamp IS NOT NULL)"
)

DAILY_ROLLUP_SQL = (
    f"WITH {_CLEAN} SELECT domain_code, event_date, CAST(SUM(count_views) AS BIGINT) AS count_views "
    "FROM clean GROUP BY domain_code, event_date"
)

DAILY_HISTORY_MERGE_SQL = (
    f"WITH {_CLEAN}, both_sides AS (SELECT domain_code, event_date, count_views FROM daily_history "
    "UNION ALL SELECT domain_code, event_date, count_views FROM clean) "
    "SELECT domain_code, event_date, CAST(SUM(count_views) AS BIGINT) AS count_views "
    "FROM both_sides GROUP BY domain_code, event_date"
)

# The labelled table computed over the rollup of the log files instead of
# the existing daily table.
REFRESH_LABELS_SQL = (
    f"WITH {_CLEAN}, rolled AS (SELECT domain_code, event_date, CAST(SUM(count_views) AS BIGINT) "
    "AS count_views FROM clean GROUP BY domain_code, event_date), "
    + labelling.CHURN_LABELS_SQL[len("WITH "):]
    .replace("FROM daily_history", "FROM rolled")
    .replace("JOIN daily_history", "JOIN rolled")
)

QUARANTINE_REASON_SUMMARY_SQL = (
    f"WITH strict AS ({STRICT_LINE_ROUTING_SQL}) SELECT event_date, COALESCE(dq_reason, 'clean') AS dq_reason, "
    "CAST(COUNT(*) AS BIGINT) AS lines, "
    "COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY event_date) AS DOUBLE) AS share_of_day "
    "FROM strict GROUP BY 1, 2"
)

REDELIVERED_FILES_SQL = (
    f"WITH {_CLEAN}, files AS (SELECT source_path, MIN(arrived_at) AS arrived_at, COUNT(*) AS line_count, "
    "string_split(source_path, '/')[-1] AS name, list_sort(list(DISTINCT value)) AS content "
    "FROM log_lines GROUP BY source_path), "
    "ordered AS (SELECT *, FIRST_VALUE(source_path) OVER (PARTITION BY name, content "
    "ORDER BY arrived_at, source_path) AS first_path FROM files), "
    "views AS (SELECT file_path, SUM(count_views) AS v FROM clean GROUP BY file_path) "
    "SELECT source_path, first_path, CAST(arrived_at AS TIMESTAMP) AS arrived_at, line_count, "
    "CAST(COALESCE(v, 0) AS BIGINT) AS doubled_views "
    "FROM ordered LEFT JOIN views ON file_path = source_path WHERE first_path <> source_path"
)
