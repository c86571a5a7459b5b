"""Medians and period starts where approximations or time zones could shift them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from viewpulse.functions.columns import month_start_ts, week_start_ts
from viewpulse.operators import anomalies, kpis


def test_median_streak_is_exact(spark):
    rows = spark.range(1, 10000, 1, 2).select(F.lit("d").alias("event_date"), F.col("id").cast("int").alias("streak_len"))
    assert kpis.streak_stats(rows).first().median_streak == 5000


def test_periods_start_at_midnight_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    days = spark.createDataFrame([(date(2024, 5, 15),)], "d date")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        week, month = days.select(F.unix_seconds(week_start_ts("d")), F.unix_seconds(month_start_ts("d"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (week, month) == (1715558400, 1714521600)


def test_zero_and_missing_days(spark):
    rows = [("a", date(2024, 1, 1), 5), ("a", date(2024, 1, 2), 0), ("b", date(2024, 1, 2), 0), ("a", date(2024, 1, 5), 3)]
    totals = kpis.daily_views(spark.createDataFrame(rows, "domain_code string, event_date date, count_views long"))
    assert [r.event_date for r in anomalies.zero_days(totals, "DAU_views").collect()] == [date(2024, 1, 2)]
    assert sorted(r.event_date for r in anomalies.missing_days(totals).collect()) == [date(2024, 1, 3), date(2024, 1, 4)]
