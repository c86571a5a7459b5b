"""Data-quality rules, routing of parsed rows, and quality reports.

The four rules of the clean table are stated once, in :data:`RULES`; the
clean filter, the quarantine reasons and the expectation counts all derive
from them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import timestamp_from_path, valid_domain

CLEAN_TABLE = "silver_projectviews_clean"


def _rules() -> dict[str, Column]:
    return {
        "valid_domain": valid_domain("domain_code"),
        "positive_views": F.col("count_views") >= 0,
        "not_null_domain": F.col("domain_code").isNotNull(),
        "not_null_timestamp": F.col("event_timestamp").isNotNull(),
    }


# The four rule names, in report order.
RULES = ("valid_domain", "positive_views", "not_null_domain", "not_null_timestamp")

def _reasons() -> dict[str, Column]:
    """Why a row is quarantined; the first reason that holds counts."""
    rules = _rules()
    return {
        "null_domain": ~rules["not_null_domain"],
        "invalid_domain": ~rules["valid_domain"],
        "negative_views": ~rules["positive_views"],
        "null_timestamp": ~rules["not_null_timestamp"],
    }


def rule_counts() -> list[Column]:
    """Aggregates for :func:`by_rule`: how many rows pass each rule, and all
    rows. A rule that is false or unknown (NULL) fails."""
    passed = [F.count_if(F.coalesce(c, F.lit(False))).alias(f"{n}_p") for n, c in _rules().items()]
    return [*passed, F.count(F.lit(1)).alias("_n")]


def by_rule(counts: DataFrame) -> DataFrame:
    """One row per rule, with what passed and failed, from ``rule_counts``."""
    rows = F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}_p").cast("long").alias("passed"),
                 (F.col("_n") - F.col(f"{n}_p")).cast("long").alias("failed"))
        for n in RULES
    ])
    return counts.select(F.inline(rows))


def expectation_metrics(parsed: DataFrame) -> DataFrame:
    """Pass and fail counts of each rule over all parsed rows, in one aggregate."""
    return by_rule(parsed.agg(*rule_counts()))


def row_count(df: DataFrame) -> DataFrame:
    """Table cardinality as a one-row DataFrame (``rows``)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def clean_rows(parsed: DataFrame) -> DataFrame:
    """Rows passing every rule. A NULL count never passes."""
    ok = F.lit(True)
    for c in _rules().values():
        ok = ok & c
    return parsed.filter(ok)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows failing a rule, with the first failing reason as ``dq_reason``.

    By design a row whose count is NULL but whose other checks pass is
    neither clean nor quarantined (the silver tables keep that behaviour); use
    :func:`viewpulse.operators.parsing.strict_line_routing` to route every
    line.
    """
    first = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in _reasons().items()])
    return parsed.withColumn("dq_reason", first).filter("dq_reason is not null")


def quality_report(clean: DataFrame, run_id: str, now: datetime, table_name: str = CLEAN_TABLE) -> DataFrame:
    """One report row: the clean table's row count as JSON, with run id and time.

    ``now`` is passed in so that reruns are repeatable; its JSON form is
    ISO-8601 UTC ending in ``Z``.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    stamp = now.astimezone(timezone.utc).replace(tzinfo=None).isoformat() + "Z"
    counted = clean.agg(F.count(F.lit(1)).cast("long").alias("total_valid_rows"))
    payload = F.to_json(F.struct(
        F.lit(run_id).alias("run_id"),
        F.col("total_valid_rows"),
        F.lit(stamp).alias("execution_timestamp"),
        F.lit(table_name).alias("table_name"),
    ))
    return counted.select(
        payload.alias("dq_report_json"),
        F.lit(run_id).alias("run_id"),
        F.lit(now).cast("timestamp").alias("execution_timestamp"),
    )


def late_file_report(lines: DataFrame, late_hours: float = 25.0) -> DataFrame:
    """Per landed file: event hour, arrival, delay in hours, lateness, lines.

    ``is_late`` means more than ``late_hours`` after the hour started (more
    than a day after the hour ended). One aggregate per file; a large file is
    combined map-side.
    """
    per_file = lines.groupBy("source_path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
    )
    ts = timestamp_from_path("source_path")
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("event_timestamp"))) / F.lit(3.6e9)
    return per_file.withColumn("event_timestamp", ts).select(
        "source_path",
        "event_timestamp",
        "arrived_at",
        delay.alias("delay_hours"),
        (delay > F.lit(late_hours)).alias("is_late"),
        "line_count",
    )


def reason_summary(routed: DataFrame) -> DataFrame:
    """Lines per event date and routing reason (``clean`` for a NULL
    reason), with the share of that date's lines. Lines without an event
    time count under a NULL date."""
    reason = F.coalesce(F.col("dq_reason"), F.lit("clean"))
    per = routed.groupBy("event_date", reason.alias("dq_reason")).agg(F.count(F.lit(1)).cast("long").alias("lines"))
    day = Window.partitionBy("event_date")
    return per.withColumn("share_of_day", F.col("lines") / F.sum("lines").over(day))


def redelivered_files(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Files that hold the same lines, under the same name, as an earlier one.

    One row per delivery after the first, with the views that its clean rows
    add to the daily totals once more. Files are compared by their distinct
    lines: number and sums of two hashes, which no order or repeat changes.
    """
    big = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    files = (
        lines.groupBy("source_path", F.xxhash64("value").alias("h1"), F.xxhash64(F.lit(1), "value").alias("h2"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("arrived_at"))
        .groupBy("source_path")
        .agg(F.min("arrived_at").alias("arrived_at"), F.sum("n").cast("long").alias("line_count"),
             F.struct(F.count(F.lit(1)), big("h1"), big("h2")).alias("content"))
        .withColumn("name", F.substring_index("source_path", "/", -1))
    )
    same = Window.partitionBy("name", "content").orderBy("arrived_at", "source_path")
    again = files.withColumn("first_path", F.first("source_path").over(same)).filter("first_path != source_path")
    views = clean.groupBy(F.col("file_path").alias("source_path")).agg(F.sum("count_views").alias("views"))
    return again.join(views, "source_path", "left").select(
        "source_path", "first_path", "arrived_at", "line_count",
        F.coalesce("views", F.lit(0)).cast("long").alias("doubled_views"),
    )
