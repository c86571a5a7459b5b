"""Parsing of raw log lines into domain codes, view counts and event times.

A clean line reads ``<domain_code> <page> <views> <rest>`` with single
spaces; the event hour comes from the file name, not from the line. All
steps are built-in expressions, so they work the same on batch and streaming
DataFrames and stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import (
    date_from_stamp, log_stamp, strict_long, timestamp_from_stamp, valid_domain,
)

# Lines starting with two double quotes are header or junk lines.
JUNK_PREFIX = '""'

# Clean-table columns in order.
PARSED_COLUMNS = [
    "domain_code", "count_views", "file_path", "_ingested_at",
    "event_timestamp", "event_date", "run_id",
]


def drop_prefixed_lines(df: DataFrame, prefix: str = JUNK_PREFIX, value: str = "value") -> DataFrame:
    """Drop lines whose text starts with ``prefix``."""
    return df.filter(~F.col(value).startswith(prefix))


def with_run_id(df: DataFrame, run_id: str, name: str = "run_id") -> DataFrame:
    """Stamp one run id, made once per run by the caller, on every row."""
    return df.withColumn(name, F.lit(run_id))


def _tokens(value: str = "value"):
    # At most 4 parts; the fourth keeps the rest of the line.
    return F.split(F.col(value), " ", 4)


def parse_log_lines(
    bronze: DataFrame,
    run_id: str,
    value: str = "value",
    path: str = "_source_path",
    ingested: str | None = "_ingested_at",
) -> DataFrame:
    """Parse bronze lines; lines with fewer than 4 space-separated parts go.

    ``domain_code`` is part one as is; ``count_views`` is part three read as a
    64-bit integer (NULL when it is not an integer); ``event_timestamp`` and
    ``event_date`` come from the file name in UTC; ``run_id`` is stamped on
    every row.
    """
    toks = _tokens(value)
    extra = [F.col(ingested).alias("_ingested_at")] if ingested else []
    split = once_per_row(bronze, [
        toks.alias("_t"), F.col(path).alias("file_path"), *extra, log_stamp(path).alias("_stamp")
    ])
    kept = split.filter(F.size("_t") == 4)
    cols = [
        F.get("_t", 0).alias("domain_code"),
        strict_long(F.get("_t", 2)).alias("count_views"),
        F.col("file_path"),
    ]
    if ingested:
        cols.append(F.col("_ingested_at"))
    cols += [
        timestamp_from_stamp("_stamp").alias("event_timestamp"),
        date_from_stamp("_stamp").alias("event_date"),
        F.lit(run_id).alias("run_id"),
    ]
    return once_per_row(kept, cols)


def once_per_row(df: DataFrame, cols: list) -> DataFrame:
    """Select ``cols`` so that each is computed once per row.

    Filters on parsed columns would otherwise be pushed below the projection
    with every column replaced by its expression, re-running the split and
    the path regex once per predicate (filters get no common-subexpression
    elimination). A one-element ``inline`` is a generator, which predicates
    on its output cannot pass.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def strict_line_routing(
    bronze: DataFrame, value: str = "value", path: str = "_source_path"
) -> DataFrame:
    """Route every bronze line exactly once with its first failing reason.

    Reasons, in order: ``malformed_line`` (fewer than 4 parts, key and count
    left NULL), ``null_domain``, ``invalid_domain``, ``negative_views``,
    ``null_views`` (the count is not an integer), ``null_timestamp``. A clean
    line has a NULL reason, so counts by reason add up to the bronze rows.
    """
    toks = _tokens(value)
    base = bronze.select(
        F.col(value).alias("value"), toks.alias("_t"), F.col(path).alias("file_path"),
        log_stamp(path).alias("_stamp"),
    )
    whole = F.size("_t") == 4
    parsed = once_per_row(base, [
        F.col("value"),
        F.when(whole, F.get("_t", 0)).alias("domain_code"),
        F.when(whole, strict_long(F.get("_t", 2))).alias("count_views"),
        F.col("file_path"),
        timestamp_from_stamp("_stamp").alias("event_timestamp"),
        date_from_stamp("_stamp").alias("event_date"),
        whole.alias("_whole"),
    ])
    reason = (
        F.when(~F.col("_whole"), "malformed_line")
        .when(F.col("domain_code").isNull(), "null_domain")
        .when(~valid_domain("domain_code"), "invalid_domain")
        .when(F.col("count_views") < 0, "negative_views")
        .when(F.col("count_views").isNull(), "null_views")
        .when(F.col("event_timestamp").isNull(), "null_timestamp")
    )
    return parsed.select(
        "value", "domain_code", "count_views", "file_path", "event_timestamp", "event_date",
        reason.alias("dq_reason"),
    )
