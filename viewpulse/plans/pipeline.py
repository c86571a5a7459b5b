"""The refresh job: landed files through every table to retention, in order.

One call runs bronze ingest, the clean and quarantine streams, the quality
report, then rebuilds the daily, padded, labelled and retention tables. The
streams resume from their checkpoints, so running again with no new files
adds nothing and the rebuilt tables come out the same; a late file changes
only its own day and therefore only its domain's labels.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import churn, quality, timeseries
from viewpulse.sources.tables import latest_version, replace_table
from viewpulse.streaming import jobs
from viewpulse.streaming.layout import Layout

STREAMED = ("bronze", "clean", "quarantine")
REBUILT = ("daily", "padded", "labelled", "retention")


def _rebuild(spark: SparkSession, layout: Layout, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    return spark.read.schema(df.schema).parquet(replace_table(df, layout.table(name), partition_by))


def refresh_all(
    spark: SparkSession,
    landing: str,
    root: str,
    mount: str | None = None,
    run_id: str | None = None,
    now: datetime | None = None,
    reset: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the whole refresh and return the labelled table.

    ``reset`` names tables to start over: each, and all made from it, gets a
    fresh output folder and checkpoint (see :class:`viewpulse.streaming.layout.Layout`).
    """
    run_id = run_id or str(uuid.uuid4())
    now = now or datetime.now(timezone.utc)
    layout = Layout(spark, root)
    layout.reset(*reset)

    jobs.ingest_raw_logs(spark, landing, layout, mount, max_files_per_trigger)
    jobs.clean_log_rows(spark, layout, run_id, max_files_per_trigger)
    jobs.quarantine_log_rows(spark, layout, run_id, max_files_per_trigger)

    clean = jobs.read_streamed(spark, layout, "clean")
    report = quality.quality_report(clean, run_id, now)
    report.write.mode("overwrite").parquet(f"{layout.folder('dq_reports')}/run={run_id}")

    daily = _rebuild(spark, layout, "daily", timeseries.daily_rollup(clean), ["event_date"])
    padded = _rebuild(spark, layout, "padded", timeseries.fill_gaps(daily))
    labelled = _rebuild(spark, layout, "labelled", churn.label_churn(padded))
    _rebuild(spark, layout, "retention", churn.churn_retention(labelled))
    return labelled


def table_row_counts(spark: SparkSession, root: str, min_rows_expected: int = 1) -> DataFrame:
    """Rows, distinct domain-days and total views of every refreshed table.

    Shows at which step rows or views get lost. The bronze table holds
    unparsed lines and so has only a number of rows.
    """
    layout = Layout(spark, root)

    def counted(name: str) -> DataFrame:
        if name == "bronze":
            rows = jobs.read_streamed(spark, layout, name)
            counts = [F.count("*"), F.lit(None), F.lit(None)]
        else:
            folder = layout.folder(name)
            rows = jobs.domain_days(spark, latest_version(spark, folder) or folder).groupBy(jobs.KEY, jobs.DATE).agg(
                F.count("*").alias("n"), F.sum(F.col(jobs.VALUE).cast("decimal(20,0)")).alias("views")
            )
            counts = [F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("views"), F.lit(0))]
        names = ("row_count", "distinct_keys", "total_views")
        return rows.agg(*[c.cast("long").alias(n) for c, n in zip(counts, names)]).select(F.lit(name).alias("table_name"), *names)

    tables = reduce(DataFrame.unionByName, [counted(name) for name in (*STREAMED, *REBUILT)])
    return tables.withColumn("enough_rows", F.col("row_count") >= min_rows_expected)
