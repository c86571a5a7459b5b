"""Log-line parsing, routing and checks: SQL agreement and worked lines."""

from __future__ import annotations

import os
from datetime import datetime
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewpulse.operators import parsing, quality
from viewpulse.plans import ingest as ig
from viewpulse.streaming import jobs
from viewpulse.streaming.layout import Layout

CASES = [
    (ig.parse_log_lines, ig.PARSE_LOG_LINES_SQL),
    (ig.strict_line_routing, ig.STRICT_LINE_ROUTING_SQL),
    (ig.expectation_metrics, ig.EXPECTATION_METRICS_SQL),
    (ig.late_file_report, ig.LATE_FILE_REPORT_SQL),
    (ig.daily_rollup, ig.DAILY_ROLLUP_SQL),
    (ig.daily_history_merge_batch, ig.DAILY_HISTORY_MERGE_SQL),
    (ig.redelivered_files, ig.REDELIVERED_FILES_SQL),
    (ig.quarantine_reason_summary, ig.QUARANTINE_REASON_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


# Invented log lines, one per case of the parsing and quality rules.
LINES = [
    ("2025/projectviews-20250101-000000", "en - 100 0"),
    ("2025/projectviews-20250101-000000", "en.m - 40 0"),
    ("2025/projectviews-20250101-000000", "ab.m.d - 0 0"),
    ("2025/projectviews-20250101-000000", "de - 7 0 extra words"),
    ("2025/projectviews-20250101-000000", '"" - 5 0'),
    ("2025/projectviews-20250101-000000", "zh-min-nan - 3 0"),
    ("2025/projectviews-20250101-000000", "EN - -1 0"),
    ("2025/projectviews-20250101-000000", "fr - -2 0"),
    ("2025/projectviews-20250101-000000", "it - 9"),
    ("2025/projectviews-20250101-000000", "es - abc 0"),
    ("2025/projectviews-20250101-010000", "en - 50 0"),
    ("misc/notes.txt", "pt - 4 0"),
]


def _bronze(spark):
    df = spark.createDataFrame(LINES, "source_path string, value string")
    from viewpulse.sources.logs import bronze_from_lines

    return bronze_from_lines(df)


def test_routing_of_worked_lines(spark):
    bronze = _bronze(spark)
    assert bronze.count() == 11
    parsed = parsing.parse_log_lines(bronze, "r1")
    clean = quality.clean_rows(parsed)
    quarantine = quality.quarantine_rows(parsed)
    assert clean.count() == 5
    reasons = sorted(r.dq_reason for r in quarantine.collect())
    assert reasons == ["invalid_domain", "invalid_domain", "negative_views", "null_timestamp"]
    daily = {r.domain_code: r.count_views for r in
             clean.groupBy("domain_code").agg(F.sum("count_views").alias("count_views")).collect()}
    assert daily == {"en": 150, "en.m": 40, "de": 7, "ab.m.d": 0}
    strict = parsing.strict_line_routing(bronze)
    by = {r.dq_reason: r["count"] for r in strict.groupBy("dq_reason").count().collect()}
    assert by == {None: 5, "invalid_domain": 2, "negative_views": 1, "null_timestamp": 1,
                  "malformed_line": 1, "null_views": 1}
    metrics = {r.rule: (r.passed, r.failed) for r in quality.expectation_metrics(parsed).collect()}
    assert metrics["positive_views"] == (7, 3)
    assert all(p + f == 10 for p, f in metrics.values())


def test_count_tokens_and_times(spark):
    rows = [("x/projectviews-20250132-000000", "a - +5 0"), ("x/projectviews-20250101-235960", "a - 007 0"),
            ("x/projectviews-20250101-230000", "a - 1e3 0"), ("x/projectviews-20250101-230000", "a - 99999999999999999999 0"),
            ("x/projectviews-20250101-230000", "a - 12,000 0"), ("x/projectviews-20250101-230000", "a -  0")]
    df = spark.createDataFrame(rows, "source_path string, value string")
    from viewpulse.sources.logs import bronze_from_lines

    out = parsing.parse_log_lines(bronze_from_lines(df), "r").collect()
    counts = [r.count_views for r in out]
    assert counts == [5, 7, None, None, None, None]
    assert out[0].event_timestamp is None and out[1].event_timestamp is None
    assert out[2].event_timestamp == datetime(2025, 1, 1, 23, 0)


def test_quality_report_json(spark):
    import json

    parsed = parsing.parse_log_lines(_bronze(spark), "run-7")
    rep = quality.quality_report(quality.clean_rows(parsed), "run-7", datetime(2025, 1, 2, 3, 4, 5)).collect()[0]
    body = json.loads(rep.dq_report_json)
    assert body == {"run_id": "run-7", "total_valid_rows": 5,
                    "execution_timestamp": "2025-01-02T03:04:05Z", "table_name": "silver_projectviews_clean"}
    assert rep.run_id == "run-7" and rep.execution_timestamp == datetime(2025, 1, 2, 3, 4, 5)


def test_many_landed_files_are_looked_up_in_few_tasks(spark, scratch):
    files = 40 * spark.sparkContext.defaultParallelism
    for i in range(files):
        folder = f"{scratch}/landing/{i}"
        os.makedirs(folder)
        with open(f"{folder}/projectviews-20240101-000000", "w") as file:
            file.write(f"en page {i} 0\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    layout = Layout(spark, f"{scratch}/lake")
    query = jobs.ingest_raw_logs(spark, f"{scratch}/landing", layout)
    assert jobs.read_streamed(spark, layout, "bronze").count() == files
    assert spark.conf.get(setting) == usual
    status = spark.sparkContext.statusTracker()
    ran = [status.getStageInfo(s) for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    assert ran and max(stage.numTasks for stage in ran if stage) < files / 4


def test_streamed_tables_are_compressed_well(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/projectviews-20240101-000000", "w") as file:
        file.write("en page 1 0\nEN page 2 0\n")
    layout = Layout(spark, f"{scratch}/lake")
    jobs.ingest_raw_logs(spark, f"{scratch}/landing", layout)
    jobs.clean_log_rows(spark, layout, "r")
    jobs.quarantine_log_rows(spark, layout, "r")
    for name in jobs.SCHEMAS:
        files = [pq.ParquetFile(path) for path in glob(f"{layout.table(name)}/**/*.parquet", recursive=True)]
        assert sum(file.metadata.num_rows for file in files) == (2 if name == "bronze" else 1)
        assert {file.metadata.row_group(0).column(0).compression for file in files if file.metadata.num_rows} == {"ZSTD"}
