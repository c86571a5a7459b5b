"""Churn labels over padded daily series, and the retention view.

A domain-day is labelled churn when, within the next ``horizon`` days, the
views fall to at most ``factor`` times the average of the previous ``days``
days. All label columns come from one window specification (entity, ordered
by date), so Catalyst evaluates them with a single sort per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, DATE, VALUE = "domain_code", "event_date", "count_views"

# Label workload: 3 days of history, a 7-day horizon and a 0.3 dip factor.
PAST_DAYS = 3
HORIZON = 7
DIP_FACTOR = 0.3


def label_churn(
    padded: DataFrame,
    days: int = PAST_DAYS,
    horizon: int = HORIZON,
    factor: float = DIP_FACTOR,
    full_windows: bool = False,
    key: str = KEY,
    date: str = DATE,
    value: str = VALUE,
) -> DataFrame:
    """Churn labels per entity-day of a padded daily table.

    * ``avg_views_past_3d``: mean of up to ``days`` previous rows.
    * ``views_plus_i``: the value ``i`` rows later (NULL past the end).
    * ``min_views_future``: smallest non-NULL of them.
    * ``threshold``: the average times ``factor``, in double.
    * ``churn``: 1 when the future minimum is at most the threshold.

    Rows without any past or any future row are dropped, which removes each
    entity's first and last day. With ``full_windows`` only rows with all
    ``days`` past rows and all ``horizon`` future rows are kept.
    """
    w = Window.partitionBy(key).orderBy(date)
    past = w.rowsBetween(-days, -1)
    ahead = w.rowsBetween(1, horizon)
    leads = [F.lead(value, i).over(w).alias(f"views_plus_{i}") for i in range(1, horizon + 1)]
    base = padded.select(
        key,
        date,
        F.col(value).cast("long").alias(value),
        F.avg(value).over(past).alias("avg_views_past_3d"),
        *leads,
        F.min(value).over(ahead).cast("long").alias("min_views_future"),
        F.count(F.lit(1)).over(past).alias("_n_past"),
    )
    threshold = F.col("avg_views_past_3d") * F.lit(float(factor))
    labelled = base.withColumn("threshold", threshold).withColumn(
        "churn",
        F.when(F.col("min_views_future") <= F.col("threshold"), 1).otherwise(0).cast("int"),
    )
    keep = F.col("min_views_future").isNotNull() & F.col("avg_views_past_3d").isNotNull()
    if full_windows:
        keep = keep & (F.col("_n_past") == days) & F.col(f"views_plus_{horizon}").isNotNull()
    return labelled.filter(keep).drop("_n_past")


def last_days(
    padded: DataFrame, days: int = PAST_DAYS, factor: float = DIP_FACTOR,
    key: str = KEY, date: str = DATE, value: str = VALUE,
) -> DataFrame:
    """Each entity's last day, with the average of the days before and the
    threshold as :func:`label_churn` computes them.

    Only entities that have a labelled day are listed: those with three or
    more days. Their last one has no outcome yet.
    """
    w = Window.partitionBy(key).orderBy(date)
    average = F.avg(value).over(w.rowsBetween(-days, -1))
    rows = padded.select(
        key, date, F.col(value).cast("long").alias(value), average.alias("avg_views_past_3d"),
        F.row_number().over(w).alias("_nr"), F.lead(date).over(w).alias("_next"),
    )
    return rows.filter("_next is null and _nr > 2").drop("_nr", "_next").withColumn(
        "threshold", F.col("avg_views_past_3d") * F.lit(float(factor))
    )


def churn_retention(
    labelled: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """Each labelled row with its entity's first labelled day as ``join_date``.

    Because labelling drops each entity's first row, ``join_date`` is one day
    after the entity was first seen. No aggregation happens here.
    """
    w = Window.partitionBy(key)
    return labelled.select(
        key, date, value, "churn", F.min(date).over(w).alias("join_date")
    )
