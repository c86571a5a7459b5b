"""Data quirks in day totals: zero days, missing days, spikes, seasonality.

Each check takes a totals table (one row per day, or per group and day with
``by``) and runs distributed. Statistics per group are window aggregates over
day-grain rows, so a group holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE = "event_date"


def zero_days(totals: DataFrame, total: str, by: Sequence[str] = (), date: str = DATE) -> DataFrame:
    """Days present whose total is 0."""
    return totals.filter(F.col(total) == 0).select(*by, date)


def missing_days(totals: DataFrame, by: Sequence[str] = (), date: str = DATE) -> DataFrame:
    """Days between the first and last day (per group) that have no row."""
    keys = list(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(date)
    else:
        # Day totals hold one row per calendar day: a global order over them
        # is bounded by the calendar span.
        w = Window.orderBy(date)
    nxt = totals.select(*keys, date, F.lead(date).over(w).alias("_next"))
    gaps = nxt.filter(F.datediff("_next", date) > 1)
    return gaps.select(
        *keys, F.explode(F.sequence(F.date_add(date, 1), F.date_sub("_next", 1))).alias(date)
    )


def spike_days(
    totals: DataFrame, total: str, k: float = 3.0, by: Sequence[str] = (), date: str = DATE
) -> DataFrame:
    """Days strictly above mean + k sample standard deviations (per group).

    The spike itself is part of the mean and deviation, so with 10 or fewer
    days a single spike cannot be found. ``spike_limit`` is that bound.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    limit = F.avg(total).over(w) + F.lit(float(k)) * F.stddev_samp(total).over(w)
    stats = totals.select(*by, date, total, limit.alias("spike_limit"))
    return stats.filter(
        F.col("spike_limit").isNotNull() & (F.col(total).cast("double") > F.col("spike_limit"))
    )


def weekday_seasonality(
    totals: DataFrame, total: str, by: Sequence[str] = (), date: str = DATE, name: str = "avg_day_views"
) -> DataFrame:
    """Mean total per weekday, Monday = 0 (per group)."""
    return totals.groupBy(*by, F.weekday(date).alias("weekday")).agg(
        F.avg(total).alias(name)
    )


def quirks_report(totals: DataFrame, total: str, date: str = DATE) -> DataFrame:
    """All day-total quirks at once: zero days, missing days and spikes.

    ``DAU_views`` is the day's total, NULL for missing days.
    """
    zero = zero_days(totals, total, date=date).join(totals, date).select(
        F.lit("sparsity_zero_views").alias("quirk"), date, F.col(total).cast("long").alias("DAU_views")
    )
    gone = missing_days(totals, date=date).select(
        F.lit("sparsity_missing_days").alias("quirk"), date, F.lit(None).cast("long").alias("DAU_views")
    )
    spikes = spike_days(totals, total, date=date).select(
        F.lit("spikes").alias("quirk"), date, F.col(total).cast("long").alias("DAU_views")
    )
    return zero.unionByName(gone).unionByName(spikes)
