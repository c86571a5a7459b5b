"""Landed log files: batch and streaming readers with lineage.

Log files are plain text, one record per line, found recursively under a
landing folder. Lines are split on ``\\n`` only, so a carriage return at the
end of a line stays part of its text. ``_source_path`` is the file's path
below the landing mount, URL-decoded, so it reads as the collector wrote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.parsing import drop_prefixed_lines

BRONZE_COLUMNS = ["value", "_ingested_at", "_source_path"]


def _file_options(reader, max_files_per_trigger: int | None = None):
    reader = reader.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def _decoded(path: Column) -> Column:
    # '+' is a literal plus in a path, not an encoded space.
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def source_path(mount: str | None = None) -> Column:
    """The file path of each row, URL-decoded, relative to ``mount``.

    Files that a Spark job landed, partitioned by ``source_path``, stand for
    the path that their folder names.

    ``mount`` is the folder (as a URI or a plain path) that stands for the
    root ``/`` of the collector's paths; without it the full URI is kept.
    """
    decoded = _decoded(F.col("_metadata.file_path"))
    named = F.regexp_extract(decoded, r"/source_path=([^/]+)/[^/]+$", 1)
    landed = lambda path: F.when(named != "", _decoded(named)).otherwise(path)
    if not mount:
        return landed(decoded)
    root = mount.rstrip("/")
    bare = root.split(":", 1)[1] if root.startswith("file:") else root
    out = decoded
    for prefix in (f"file://{bare}", f"file:{bare}", root):
        out = F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(out)
    return landed(out)


def with_lineage(df: DataFrame, mount: str | None = None) -> DataFrame:
    """Add ingest time and source path to each line."""
    return df.select(
        F.col("value"),
        F.current_timestamp().alias("_ingested_at"),
        source_path(mount).alias("_source_path"),
    )


def read_log_stream(
    spark: SparkSession, path: str, mount: str | None = None, max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Bronze stream: every text file under ``path``, junk lines dropped.

    ``max_file_age`` is large so that files landing long after their
    neighbours (late and retried deliveries) are still picked up.
    """
    reader = _file_options(spark.readStream.format("text"), max_files_per_trigger)
    reader = reader.option("maxFileAge", max_file_age)
    return with_lineage(drop_prefixed_lines(reader.load(path)), mount)


def read_log_files(spark: SparkSession, path: str, mount: str | None = None) -> DataFrame:
    """Batch backfill of the same folder: the same rows as the stream."""
    reader = _file_options(spark.read.format("text"))
    return with_lineage(drop_prefixed_lines(reader.load(path)), mount)


def bronze_from_lines(lines: DataFrame, ingested_at: str | Column | None = None) -> DataFrame:
    """Bronze rows from a table of landed lines (``source_path``, ``value``).

    Used where the landed lines are already a table, for example a dump of the
    landing folder. ``_ingested_at`` is the current time unless a column is
    named.
    """
    ts = F.current_timestamp() if ingested_at is None else (
        F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at)
    return drop_prefixed_lines(lines).select(
        "value", ts.alias("_ingested_at"), F.col("source_path").alias("_source_path")
    )
