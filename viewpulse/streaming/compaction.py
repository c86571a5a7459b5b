"""Merge the many small files of the streamed tables, for batch readers.

Streams write a file per task and micro-batch, and other streams follow those
files one by one. The streamed tables therefore stay as they are: the merged
rows go to tables beside them. A run that stops midway loses nothing and is
simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.streaming.jobs import BRONZE_SCHEMA, CLEAN_SCHEMA, DATE
from viewpulse.streaming.layout import Layout

#: Tables to merge, with the columns that partition them.
TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {"bronze": (BRONZE_SCHEMA, ()), "clean": (CLEAN_SCHEMA, (DATE,))}
TARGET_SIZE = 128 << 20


def _per_partition(rows: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """``day``, ``n`` rows, ``files`` with rows and their ``bytes``."""
    day = F.col(DATE) if partition_by else F.lit(None).cast("date")
    files = rows.groupBy(
        day.alias("day"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    ).agg(F.count("*").alias("n"))
    return files.groupBy("day").agg(F.sum("n").alias("n"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def merge_files(spark: SparkSession, layout: Layout, name: str, target_size: int = TARGET_SIZE) -> DataFrame:
    """Write table ``name`` again as ``<name>_merged``, in files of about
    ``target_size`` bytes; returns what :func:`merge_small_files` reports."""
    schema, partition_by = TABLES[name]
    rows = spark.read.schema(schema).parquet(layout.folder(name))
    before = _per_partition(rows, partition_by)
    # One row per calendar day. Each part of a day is a task of its own, so the
    # sizes of the files do not depend on how many tasks a shuffle has.
    parts = before.select("day", F.least("files", F.ceil(F.col("bytes") / target_size)).alias("parts"))
    parts = parts.withColumn("first", F.sum("parts").over(Window.orderBy("day")) - F.col("parts"))
    total = parts.agg(F.coalesce(F.sum("parts"), F.lit(0))).first()[0]
    day = F.col(DATE) if partition_by else F.lit(None).cast("date")
    part = F.col("first") + F.pmod(F.xxhash64(*schema.names), F.col("parts"))
    spread = rows.join(F.broadcast(parts), day.eqNullSafe(F.col("day"))).repartitionById(max(total, 1), part.cast("int"))
    writer = spread.select(*schema.names).write.mode("overwrite")
    path = layout.table(f"{name}_merged")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)

    after = _per_partition(spark.read.schema(schema).parquet(path), partition_by)
    both = before.select("day", F.lit(0).alias("n"), F.col("files").alias("old"), F.lit(0).alias("new")).unionByName(
        after.select("day", "n", F.lit(0).alias("old"), F.col("files").alias("new"))
    )
    return both.groupBy(F.col("day").alias(DATE)).agg(
        F.sum("n").alias("row_count"), F.sum("old").alias("files_before"), F.sum("new").alias("files_after")
    ).select(F.lit(name).alias("table_name"), DATE, "row_count", "files_before", "files_after")


def merge_small_files(spark: SparkSession, layout: Layout, target_size: int = TARGET_SIZE) -> DataFrame:
    """Merge the files of the bronze and clean tables.

    One row per table and event date (NULL for bronze, which has no
    partitions): rows in the merged table, and files with rows before and
    after. A partition never gets more files than it had.
    """
    return reduce(DataFrame.unionByName, [merge_files(spark, layout, name, target_size) for name in TABLES])
