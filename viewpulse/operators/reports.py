"""Dashboard tables over the retention view: cohorts, funnel, churn rates.

The retention view has one row per labelled entity-day with ``churn`` and the
entity's ``join_date``. Every report first reduces to one row per entity (or
entity and week), which bounds the work per key by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import monday_of, ratio

KEY, DATE, VALUE = "domain_code", "event_date", "count_views"


def _period_start(d, period: str):
    if period == "week":
        return monday_of(d)
    if period == "month":
        return F.trunc(F.col(d) if isinstance(d, str) else d, "month")
    raise ValueError(f"period must be 'week' or 'month', not {period!r}")


def _periods_between(start, end, period: str):
    if period == "week":
        return (F.datediff(end, start) / 7).cast("int")
    return F.months_between(end, start).cast("int")


def cohort_retention(
    retention: DataFrame, key: str = KEY, date: str = DATE, period: str = "week"
) -> DataFrame:
    """Share of each join cohort with a non-churn day, by periods since joining.

    With ``period="week"`` the cohort is the Monday of ``join_date``
    (``cohort_week``) and ``weeks_since`` counts Mondays from it to the row's
    week; ``period="month"`` gives ``cohort_month`` and ``months_since``.
    ``retained`` counts the cohort's entities with at least one
    ``churn = 0`` row in that period.
    """
    cohort, since = f"cohort_{period}", f"{period}s_since"
    start = _period_start("join_date", period)
    rows = retention.select(
        key,
        start.alias(cohort),
        _periods_between(start, _period_start(date, period), period).alias(since),
        "churn",
    )
    per_entity_period = rows.groupBy(key, cohort, since).agg(
        F.max(F.when(F.col("churn") == 0, 1).otherwise(0)).alias("_kept")
    )
    cells = per_entity_period.groupBy(cohort, since).agg(
        F.sum("_kept").cast("long").alias("retained")
    )
    sizes = rows.groupBy(cohort).agg(F.countDistinct(key).cast("long").alias("cohort_size"))
    return cells.join(sizes, cohort).select(
        cohort,
        since,
        "cohort_size",
        "retained",
        ratio("retained", "cohort_size").alias("retention_rate"),
    )


def churn_funnel(
    retention: DataFrame,
    within_days: int = 90,
    key: str = KEY,
    date: str = DATE,
    value: str = VALUE,
) -> DataFrame:
    """Nested stages: entities labelled, of those active, of those flagged
    within ``within_days`` of joining.
    """
    per_entity = retention.groupBy(key).agg(
        F.max(F.when(F.col(value) > 0, 1).otherwise(0)).alias("_active"),
        F.max(
            F.when(
                (F.col("churn") == 1) & (F.col(date) < F.date_add("join_date", within_days)), 1
            ).otherwise(0)
        ).alias("_flagged"),
    )
    counts = per_entity.agg(
        F.count(F.lit(1)).cast("long").alias("labelled"),
        F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("active"),
        F.coalesce(F.sum(F.col("_active") * F.col("_flagged")), F.lit(0)).cast("long").alias("flagged"),
    )
    stages = F.array(
        F.struct(F.lit("labelled").alias("stage"), F.lit(1).alias("stage_order"),
                 F.col("labelled").alias("domains"), F.lit(1.0).alias("share_of_previous")),
        F.struct(F.lit("active").alias("stage"), F.lit(2).alias("stage_order"),
                 F.col("active").alias("domains"), ratio("active", "labelled").alias("share_of_previous")),
        F.struct(F.lit("flagged_90d").alias("stage"), F.lit(3).alias("stage_order"),
                 F.col("flagged").alias("domains"), ratio("flagged", "active").alias("share_of_previous")),
    )
    return counts.select(F.inline(stages))


def churn_rate(retention: DataFrame, date: str = DATE, period: str = "week") -> DataFrame:
    """Share of labelled entity-days flagged, per Monday-based week
    (``week_start``) or calendar month (``month_start``)."""
    return retention.groupBy(_period_start(date, period).alias(f"{period}_start")).agg(
        F.count(F.lit(1)).cast("long").alias("labelled_rows"),
        F.count_if(F.col("churn") == 1).cast("long").alias("churned_rows"),
    ).withColumn("churn_rate", ratio("churned_rows", "labelled_rows"))


def churn_rate_by_weekday(retention: DataFrame, date: str = DATE) -> DataFrame:
    """Share of labelled entity-days flagged, per weekday (Monday = 0)."""
    return retention.groupBy(F.weekday(date).alias("weekday")).agg(
        F.count(F.lit(1)).cast("long").alias("labelled_rows"),
        F.count_if(F.col("churn") == 1).cast("long").alias("churned_rows"),
    ).withColumn("churn_rate", ratio("churned_rows", "labelled_rows"))


def churn_history(labelled: DataFrame, key: str = "domain_code", date: str = "event_date",
                  label: str = "churn") -> DataFrame:
    """Per entity: labelled days, flagged days and the longest run of
    consecutive calendar days that are all flagged (0 when none is)."""
    days = labelled.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("labelled_days"),
        F.count_if(F.col(label) == 1).cast("long").alias("flagged_days"),
    )
    # Within a run, date and row number rise together.
    nr = F.row_number().over(Window.partitionBy(key).orderBy(date))
    runs = labelled.filter(F.col(label) == 1).select(key, F.date_sub(date, nr).alias("run")).groupBy(key, "run").count()
    longest = runs.groupBy(key).agg(F.max("count").cast("int").alias("longest"))
    return days.join(longest, key, "left").select(
        key, "labelled_days", "flagged_days", F.coalesce("longest", F.lit(0)).alias("longest_flagged_run")
    )


def monthly_movement(daily: DataFrame, key: str = "domain_code", date: str = "event_date",
                     value: str = "count_views") -> DataFrame:
    """Per calendar month: entities active, new, returning and lost.

    An entity is active in a month with views. It is lost in the month after
    its last active one, also when it never comes back. Months without rows
    are included.
    """
    month = F.trunc(F.col(date), "month").alias("month_start")
    active = daily.filter(F.col(value) > 0).select(key, month).distinct()
    own = Window.partitionBy(key).orderBy("month_start")
    last, following = F.lag("month_start").over(own), F.lead("month_start").over(own)
    after = F.add_months("month_start", 1)
    events = active.select(
        "month_start", after.alias("after"),
        last.isNull().alias("new"), (last < F.add_months("month_start", -1)).alias("returning"),
        (following.isNull() | (following > after)).alias("leaves"),
    )
    counts = events.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("new").alias("new"), F.count_if("returning").alias("returning")
    )
    lost = events.filter("leaves").groupBy(F.col("after").alias("month_start")).agg(F.count(F.lit(1)).alias("lost"))
    span = daily.agg(F.trunc(F.min(date), "month").alias("a"), F.trunc(F.max(date), "month").alias("b")).filter("a is not null")
    months = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month_start"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    # One row per calendar month.
    before = F.lag(count("active")).over(Window.orderBy("month_start"))
    return months.join(counts, "month_start", "left").join(lost, "month_start", "left").select(
        "month_start", count("active").alias("active_domains"), count("new").alias("new_domains"),
        count("returning").alias("returning_domains"), count("lost").alias("lost_domains"),
        ratio(count("lost"), before).alias("churn_rate"),
    )
