"""Engagement KPIs: period totals, streaks, shares and concentration.

Day, week and month "active users" are sums of views: the logs carry no user
ids, so a domain-day's views stand in for activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import month_start_ts, ratio, week_start_ts

KEY, DATE, VALUE = "domain_code", "event_date", "count_views"


def daily_views(daily: DataFrame, date: str = DATE, value: str = VALUE) -> DataFrame:
    """``DAU_views``: total views of all entities per day with rows."""
    return daily.groupBy(date).agg(F.sum(value).cast("long").alias("DAU_views"))


def weekly_views(daily: DataFrame, date: str = DATE, value: str = VALUE) -> DataFrame:
    """``WAU_views`` per Monday-based week; ``week_start`` is a timestamp."""
    return daily.groupBy(week_start_ts(date).alias("week_start")).agg(
        F.sum(value).cast("long").alias("WAU_views")
    )


def monthly_views(daily: DataFrame, date: str = DATE, value: str = VALUE) -> DataFrame:
    """``MAU_views`` per calendar month; ``month_start`` is a timestamp."""
    return daily.groupBy(month_start_ts(date).alias("month_start")).agg(
        F.sum(value).cast("long").alias("MAU_views")
    )


def activity_streaks(
    daily: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """Session-length proxy over the unpadded daily rows.

    ``streak_group`` counts zero-view rows so far (inclusive). ``streak_len``
    is 0 on a zero row; on an active row it is the row's position within its
    group, where the zero row that opens a group takes position 1, so views
    5, 0, 5, 5 give 1, 0, 2, 3. Absent days do not break a streak.

    One window specification: the position is the row number minus the row
    number of the last zero row, so no second shuffle by group is needed.
    """
    w = Window.partitionBy(key).orderBy(date)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.col(value) == 0
    rn = F.row_number().over(w)
    last_zero = F.max(F.when(zero, rn)).over(upto)
    step = daily.select(
        key,
        date,
        value,
        F.when(F.col(value) > 0, 1).otherwise(0).cast("int").alias("is_active"),
        F.sum(F.when(zero, 1).otherwise(0)).over(upto).cast("long").alias("streak_group"),
        rn.alias("_rn"),
        last_zero.alias("_lz"),
    )
    length = F.when(
        F.col("is_active") == 0, F.lit(0)
    ).otherwise(F.col("_rn") - F.coalesce(F.col("_lz") - 1, F.lit(0)))
    return step.withColumn("streak_len", length.cast("int")).drop("_rn", "_lz")


def padded_streaks(
    padded: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """Exact streaks of consecutive active days on a padded series.

    ``streak_len`` is the number of consecutive active days ending on the
    day, 0 on inactive days: views 5, 0, 5, 5 give 1, 0, 1, 2.
    """
    w = Window.partitionBy(key).orderBy(date)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    active = F.col(value) > 0
    last_idle = F.max(F.when(~active, rn)).over(upto)
    step = padded.select(
        key, date, value, "is_missing",
        F.when(active, 1).otherwise(0).cast("int").alias("is_active"),
        rn.alias("_rn"), last_idle.alias("_li"),
    )
    length = F.when(F.col("is_active") == 0, F.lit(0)).otherwise(
        F.col("_rn") - F.coalesce(F.col("_li"), F.lit(0))
    )
    return step.withColumn("streak_len", length.cast("int")).drop("_rn", "_li")


def streak_stats(streaks: DataFrame, date: str = DATE) -> DataFrame:
    """Average and median streak length per day, zero streaks included.

    The median is an observed value (the lower median). It is exact: the
    aggregate keeps one count per distinct streak length.
    """
    return streaks.groupBy(date).agg(
        F.avg("streak_len").alias("avg_streak"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY streak_len)").cast("int").alias("median_streak"),
    )


def daily_share(daily: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """``p_d``: an entity's views over that day's total (NULL on a 0 total).

    Day totals have one row per calendar day, so broadcasting them is bounded
    by the calendar span, never by traffic or entity count.
    """
    totals = daily.groupBy(date).agg(F.sum(value).cast("long").alias("total_views"))
    return daily.select(key, date, value).join(F.broadcast(totals), date, "left").select(
        key, date, value, "total_views", ratio(value, "total_views").alias("p_d")
    )


def content_diversity(daily: DataFrame, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Per day ``HHI = sum(p_d^2)`` and ``diversity = 1 - HHI``.

    Computed in one aggregate as ``sum(v^2) / sum(v)^2`` instead of joining
    the shares back: no join, one shuffle with map-side combine.
    """
    v = F.col(value).cast("double")
    agg = daily.groupBy(date).agg(
        F.sum(v * v).alias("_sq"), F.sum(v).alias("_tot")
    )
    hhi = F.when(F.col("_tot") != 0, F.col("_sq") / (F.col("_tot") * F.col("_tot")))
    return agg.select(date, hhi.alias("HHI"), (F.lit(1.0) - hhi).alias("diversity"))


def views_by_weekday(daily: DataFrame, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Mean views of an entity-day row per weekday, Monday (0) first."""
    return (
        daily.groupBy(
            F.weekday(date).alias("weekday"), F.date_format(date, "EEEE").alias("day_name")
        )
        .agg(F.avg(value).alias("avg_views"))
        .orderBy("weekday")
    )


def engagement_kpis(daily: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Per day: DAU, WAU and MAU views, streak average and exact lower
    median, HHI and diversity, in one table.

    Everything per day comes from one aggregate over the streak rows; week
    and month totals are windows over that day-level table, whose size is
    bounded by the calendar.
    """
    streaks = activity_streaks(daily, key, date, value)
    v = F.col(value).cast("double")
    per_day = streaks.groupBy(date).agg(
        F.sum(value).cast("long").alias("DAU_views"),
        F.avg("streak_len").alias("avg_streak"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY streak_len)").cast("int").alias("median_streak"),
        F.sum(v * v).alias("_sq"),
        F.sum(v).alias("_tot"),
    )
    week = Window.partitionBy(week_start_ts(date))
    month = Window.partitionBy(month_start_ts(date))
    hhi = F.when(F.col("_tot") != 0, F.col("_sq") / (F.col("_tot") * F.col("_tot")))
    return per_day.select(
        date,
        "DAU_views",
        F.sum("DAU_views").over(week).cast("long").alias("WAU_views"),
        F.sum("DAU_views").over(month).cast("long").alias("MAU_views"),
        "avg_streak",
        "median_streak",
        hhi.alias("HHI"),
        (F.lit(1.0) - hhi).alias("diversity"),
    )
