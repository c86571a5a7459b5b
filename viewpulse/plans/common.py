"""Helpers shared by the jobs: input tables and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewpulse.sources.tables import read_table, workspace


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing gold table of daily views per domain."""
    return read_table(spark, data_dir, "daily_history").select(
        "domain_code", "event_date", "count_views"
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published churn risk scores with outcomes."""
    return read_table(spark, data_dir, "prediction_log")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log lines as a table (one row per line of each file)."""
    return read_table(spark, data_dir, "log_lines")


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job writes its tables: ``out_dir``, or a fresh folder for
    this run under the shared workspace."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{workspace(spark)}/viewpulse/{job}-{uuid.uuid4().hex[:12]}"


def keep(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, a folder of this run, and return it read back.

    Reading back cuts the lineage: later steps start from stored files, so a
    lost executor never recomputes the upstream shuffles.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
