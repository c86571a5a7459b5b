"""Incremental jobs from landed log files to the daily table.

Every job is a Structured Streaming query run with ``availableNow``: it takes
everything that has landed since its checkpoint, then stops. Run them on a
schedule, or with another trigger for continuous operation. Restarting after
a stop resumes from the checkpoint; file sinks commit through their metadata
log, so no row is written twice.

* bronze:     landed text files -> append-only ``bronze`` table
* silver:     bronze -> ``clean`` (partitioned by event date) and, from an
              independent stream of the same bronze, ``quarantine``
* daily:      clean -> daily totals per batch, merged in levels, summed when read
* merge:      the same, on top of an existing daily table
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from viewpulse.operators import parsing, quality
from viewpulse.sources.logs import read_log_stream
from viewpulse.streaming.layout import Layout, exists
from viewpulse.streaming.totals import SCHEMA as TOTALS_SCHEMA
from viewpulse.streaming.totals import add_totals, read_totals

BRONZE_SCHEMA = StructType([
    StructField("value", StringType()),
    StructField("_ingested_at", TimestampType()),
    StructField("_source_path", StringType()),
])

CLEAN_SCHEMA = StructType([
    StructField("domain_code", StringType()),
    StructField("count_views", LongType()),
    StructField("file_path", StringType()),
    StructField("_ingested_at", TimestampType()),
    StructField("event_timestamp", TimestampType()),
    StructField("run_id", StringType()),
    StructField("event_date", DateType()),
])

#: The streamed tables. Readers name the schema, so that one without rows reads.
SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "clean": CLEAN_SCHEMA,
    "quarantine": StructType([*(CLEAN_SCHEMA[c] for c in parsing.PARSED_COLUMNS), StructField("dq_reason", StringType())]),
}

KEY, DATE, VALUE = "domain_code", "event_date", "count_views"
# Spark remembers a query's last 100 batches; this is often enough to see each.
_POLL_SECONDS = 2
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _listing_in_few_tasks(job: Callable) -> Callable:
    """Let a job look up its files in a few tasks per core.

    Spark takes a task per file or folder, up to 10,000, and does so several
    times per batch, which for small files lasts longer than reading them. The
    session has its own setting back when the job ends.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        usual = spark.conf.get(_LISTING_TASKS)
        spark.conf.set(_LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(_LISTING_TASKS, usual)

    return run


def _run(writer, checkpoint: str, seen: Callable[[StreamingQueryProgress], None] | None = None):
    """Start with ``availableNow`` and wait; returns the finished query.

    Files are compressed with Zstandard: log lines then take about half the
    space that they do with Spark's usual codec. ``seen`` is called once for
    each batch that took in rows, soon after it.
    """
    q = writer.option("compression", "zstd").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    last, done = -1, False
    while not done:
        done = q.awaitTermination(_POLL_SECONDS) if seen else q.awaitTermination() or True
        for progress in q.recentProgress if seen else ():
            if progress.batchId > last and progress.numInputRows > 0:
                seen(progress)
                last = progress.batchId
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


@_listing_in_few_tasks
def ingest_raw_logs(
    spark: SparkSession,
    landing: str,
    layout: Layout,
    mount: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append every newly landed line to ``bronze`` with lineage."""
    stream = read_log_stream(spark, landing, mount, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", layout.table("bronze"))
    return _run(writer, layout.checkpoint("bronze"))


def read_streamed(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The rows that the streams have written to one of ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(layout.folder(name))


def _new_rows(spark: SparkSession, layout: Layout, name: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(layout.folder(name))


@_listing_in_few_tasks
def clean_log_rows(spark: SparkSession, layout: Layout, run_id: str, max_files_per_trigger: int | None = None):
    """Parse new bronze rows and append the clean ones, partitioned by date.

    The four rules are counted over all parsed rows in the same pass, and
    added to the ``expectations`` table once a batch is done. Each batch has a
    folder of its own there, so one that is repeated counts once. If the whole
    application is lost within seconds of a batch's end, that batch's counts
    are missing; its rows are not.
    """
    parsed = parsing.parse_log_lines(_new_rows(spark, layout, "bronze", max_files_per_trigger), run_id)
    clean = quality.clean_rows(parsed.observe("rules", *quality.rule_counts())).select(*parsing.PARSED_COLUMNS)
    path = layout.folder("expectations")

    def record(progress: StreamingQueryProgress) -> None:
        counts = spark.createDataFrame([progress.observedMetrics["rules"].asDict()])
        rows = quality.by_rule(counts).withColumn("run_id", F.lit(run_id))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={progress.batchId}")

    writer = (
        clean.writeStream.format("parquet").outputMode("append")
        .partitionBy(DATE).option("path", layout.table("clean"))
    )
    return _run(writer, layout.checkpoint("clean"), record)


@_listing_in_few_tasks
def quarantine_log_rows(spark: SparkSession, layout: Layout, run_id: str, max_files_per_trigger: int | None = None):
    """Route failing rows of a second, independent bronze stream to
    ``quarantine`` with their first failing reason."""
    parsed = parsing.parse_log_lines(_new_rows(spark, layout, "bronze", max_files_per_trigger), run_id)
    bad = quality.quarantine_rows(parsed).select(*parsing.PARSED_COLUMNS, "dq_reason")
    writer = bad.writeStream.format("parquet").outputMode("append").option("path", layout.table("quarantine"))
    return _run(writer, layout.checkpoint("quarantine"))


@_listing_in_few_tasks
def _follow_clean(spark: SparkSession, layout: Layout, table: str, max_files_per_trigger: int | None):
    rows = _new_rows(spark, layout, "clean", max_files_per_trigger)
    return _run(rows.writeStream.foreachBatch(add_totals(layout.folder(table))), layout.checkpoint(table))


def streaming_daily_rollup(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None):
    """Keep per-domain daily totals current from the clean stream.

    No day is ever closed: a file that arrives days late adds to its own event
    date. Read the totals with :func:`read_daily`.
    """
    return _follow_clean(spark, layout, "daily_live", max_files_per_trigger)


def seed_daily(spark: SparkSession, layout: Layout, history: DataFrame, table: str = "daily_merged") -> str:
    """Start a mergeable daily table from an existing one (once)."""
    path = layout.folder(table)
    if not exists(spark, f"{path}/batch=-1/_SUCCESS"):
        history.select(KEY, DATE, VALUE).write.mode("overwrite").parquet(f"{path}/batch=-1")
    return path


def merge_new_daily(spark: SparkSession, layout: Layout, table: str = "daily_merged",
                    max_files_per_trigger: int | None = None):
    """Add the daily totals of newly cleaned rows to the daily table.

    The checkpoint remembers which files were merged, so running again over
    the same files adds nothing.
    """
    return _follow_clean(spark, layout, table, max_files_per_trigger)


def domain_days(spark: SparkSession, path: str) -> DataFrame:
    """Domain, day and views of any table that has them, also an empty one."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(path)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Total views per domain and day over all batches written under ``path``."""
    return read_totals(spark, path)
