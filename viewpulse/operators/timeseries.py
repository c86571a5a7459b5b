"""Daily series per entity: rollup, spans, gaps, spine and padding.

The daily table holds at most one row per (entity, day), so a window
partitioned by entity holds at most one row per calendar day of that entity:
its size is bounded by the calendar span, not by traffic. Hot entities (one
domain with a large share of the raw lines) are absorbed earlier by the
map-side combine of :func:`daily_rollup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, DATE, VALUE = "domain_code", "event_date", "count_views"


def daily_rollup(
    clean: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """Sum of views per entity and day. Repeated lines add up.

    A hash aggregate with partial (map-side) aggregation: a hot entity is
    combined inside each input task before the shuffle, so no task receives
    more than one partial row per (entity, day) per input split.
    """
    return clean.groupBy(key, date).agg(F.sum(value).cast("long").alias(value))


def entity_span(daily: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """First and last day with a row per entity."""
    return daily.groupBy(key).agg(
        F.min(date).alias("start_date"), F.max(date).alias("end_date")
    )


def find_gaps(
    daily: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """Rows more than one day after the entity's previous row."""
    w = Window.partitionBy(key).orderBy(date)
    prev = daily.select(key, date, value, F.lag(date).over(w).alias("prev_date"))
    gap = F.datediff(F.col(date), F.col("prev_date"))
    return (
        prev.withColumn("gap_days", gap.cast("int"))
        .filter(F.col("prev_date").isNotNull() & (F.col("gap_days") > 1))
    )


def date_spine(daily: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Every day from each entity's first to its last row, inclusive."""
    span = entity_span(daily, key, date)
    return span.select(
        key, F.explode(F.sequence("start_date", "end_date")).alias(date)
    )


def fill_gaps(
    daily: DataFrame,
    key: str = KEY,
    date: str = DATE,
    value: str = VALUE,
    until: str | None = None,
) -> DataFrame:
    """Padded daily table: absent days inside an entity's span get 0 views.

    ``is_missing`` is true exactly on the added days. Padding stops at the
    entity's own last day unless ``until`` (a ``yyyy-MM-dd`` day) is given,
    in which case it runs to that day.

    Instead of building a spine and joining the data back (an aggregate, a
    generate and a join), each row is expanded to itself plus the missing days
    before the entity's next row, using ``lead`` over one window: one shuffle,
    no join.
    """
    w = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(date).over(w)
    if until is not None:
        stop = F.coalesce(nxt, F.date_add(F.to_date(F.lit(until)), 1))
    else:
        stop = F.coalesce(nxt, F.date_add(F.col(date), 1))
    with_next = daily.select(key, date, value, stop.alias("_stop"))
    days = F.sequence(F.col(date), F.date_sub(F.col("_stop"), 1))
    exploded = with_next.select(
        key, value, date, F.posexplode(F.when(F.col("_stop") > F.col(date), days)
                                       .otherwise(F.array(F.col(date)))).alias("_i", "_d")
    )
    return exploded.select(
        key,
        F.col("_d").alias(date),
        F.when(F.col("_i") == 0, F.col(value)).otherwise(F.lit(0)).cast("long").alias(value),
        (F.col("_i") > 0).alias("is_missing"),
    )


def missing_entity_days(daily: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Days inside each entity's span that have no row."""
    w = Window.partitionBy(key).orderBy(date)
    nxt = daily.select(key, date, F.lead(date).over(w).alias("_next"))
    gaps = nxt.filter(F.datediff("_next", date) > 1)
    return gaps.select(
        key,
        F.explode(F.sequence(F.date_add(date, 1), F.date_sub("_next", 1))).alias(date),
    )


def missing_dates_summary(padded: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Per entity with padded days: how many and which (``yyyy-MM-dd``).

    The date list of one entity is bounded by its calendar span.
    """
    miss = padded.filter(F.col("is_missing"))
    return miss.groupBy(key).agg(
        F.count(F.lit(1)).alias("missing_count"),
        F.sort_array(F.collect_set(F.date_format(date, "yyyy-MM-dd"))).alias("missing_dates"),
    )


def entity_trend(
    daily: DataFrame, entity: str, key: str = KEY, date: str = DATE, value: str = VALUE
) -> DataFrame:
    """One entity's series in date order (exact, case-sensitive key match).

    The equality filter is pushed to the Parquet scan.
    """
    return daily.filter(F.col(key) == F.lit(entity)).select(date, value).orderBy(date)


def key_check(daily: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Total rows against distinct (entity, day) pairs, in one aggregation."""
    per_key = daily.groupBy(key, date).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_keys"))


def merge_daily(
    history: DataFrame,
    update: DataFrame,
    key: str = KEY,
    date: str = DATE,
    value: str = VALUE,
) -> DataFrame:
    """Add new daily totals to an existing daily table (upsert by addition).

    Rows present on one side only pass through. Implemented as a union and a
    re-aggregation rather than a full outer join, so both sides keep their
    map-side combine and a key on one side only never meets a join.
    """
    both = history.select(key, date, value).unionByName(update.select(key, date, value))
    return both.groupBy(key, date).agg(F.sum(value).cast("long").alias(value))
