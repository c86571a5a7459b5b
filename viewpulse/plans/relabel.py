"""Labels brought up to date after new and late files, and what changed.

A day's views decide the labels of the week before it and of the three days
after it, nothing else. So new files are summed by domain and day, only the
stretches of days around these are labelled again, and all other labels stay
as they are stored. The stored tables, and the list of files that they cover,
belong to one state, which a single write replaces.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators import churn, parsing, quality, timeseries
from viewpulse.plans.common import keep, log_lines, output_dir
from viewpulse.plans.ingest import BACKFILL_RUN_ID, REFRESH_LABELS_SQL
from viewpulse.plans.labelling import LABEL_COLUMNS
from viewpulse.sources.logs import bronze_from_lines
from viewpulse.sources.tables import latest_version, replace_table

KEY, DATE, VALUE = timeseries.KEY, timeseries.DATE, timeseries.VALUE
_DAILY = f"{KEY} string, {DATE} date, {VALUE} long"


def affected_stretches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Domain, ``first`` and ``last`` day of the stretches whose labels may
    change when the daily totals ``new`` are added to ``old``.

    A day before or after the domain's old days also adds the days between;
    a domain without old days grows from its first new one. Stretches of a
    domain do not overlap.
    """
    day = Window.partitionBy(KEY)
    days = new.select(KEY, DATE).distinct().withColumn("begin", F.min(DATE).over(day))
    days = days.join(timeseries.entity_span(old), KEY, "left")
    first = F.least(F.col(DATE), F.coalesce("end_date", "begin"))
    last = F.greatest(F.col(DATE), F.coalesce("start_date", "begin"))
    reach = days.select(KEY, F.date_sub(first, churn.HORIZON).alias("first"), F.date_add(last, churn.PAST_DAYS).alias("last"))
    # One row per changed day of a domain.
    before = Window.partitionBy(KEY).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(KEY).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first") > F.date_add(F.max("last").over(before), 1), F.lit(True))
    numbered = reach.withColumn("apart", apart.cast("int")).withColumn("nr", F.sum("apart").over(upto))
    return numbered.groupBy(KEY, "nr").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("nr")


def labels_of(daily: DataFrame, stretches: DataFrame) -> DataFrame:
    """The labels of all days in ``stretches``, equal to those that labelling
    the whole daily table gives.

    A stretch is padded and labelled by itself, with the days that its first
    and last labels look at. Where the domain has no row on the outermost of
    these days but goes on beyond it, a day without views stands there.
    """
    span = timeseries.entity_span(daily)
    wide = stretches.join(span, KEY).select(
        KEY, "first", "last",
        F.greatest("start_date", F.date_sub("first", churn.PAST_DAYS)).alias("low"),
        F.least("end_date", F.date_add("last", churn.HORIZON)).alias("high"),
    ).filter("low <= high")
    part = F.struct(KEY, "first").alias("part")
    rows = daily.join(wide, KEY).filter(F.col(DATE).between(F.col("low"), F.col("high"))).select(part, "last", DATE, VALUE)
    ends = wide.select(part, "last", F.explode(F.array("low", "high")).alias(DATE), F.lit(0).cast("long").alias(VALUE))
    filled = rows.unionByName(ends).groupBy("part", "last", DATE).agg(F.sum(VALUE).alias(VALUE))
    padded = timeseries.fill_gaps(filled.select("part", DATE, VALUE), key="part")
    labelled = churn.label_churn(padded, key="part").join(wide.select(part, "last"), "part")
    inside = labelled.filter(F.col(DATE).between(F.col("part.first"), F.col("last")))
    return inside.withColumn(KEY, F.col(f"part.{KEY}")).select(LABEL_COLUMNS)


def update_labels(spark: SparkSession, lines: DataFrame, root: str, as_of: datetime | None = None) -> DataFrame:
    """Add the files of ``lines`` that the labels under ``root`` don't cover
    yet, and return the labels that are new or changed.

    Only files that arrived at or before ``as_of`` count. The result has the
    label columns, ``change`` (``added`` or ``changed``) and ``old_churn``. A
    run that stops midway leaves the old state, and the next one starts there.
    """
    pointer, out = latest_version(spark, f"{root}/state"), f"{root}/tables/{uuid.uuid4().hex}"
    old = spark.read.parquet(pointer).first().tables if pointer else None

    def stored(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{old}/{name}") if old else spark.createDataFrame([], schema)

    covered = stored("files", "source_path string")
    arrived = lines.groupBy("source_path").agg(F.min("arrived_at").alias("arrived_at"))
    arrived = arrived if as_of is None else arrived.filter(F.col("arrived_at") <= F.lit(as_of))
    files = keep(spark, arrived.select("source_path").join(covered, "source_path", "left_anti"), f"{out}/new_files")
    parsed = parsing.parse_log_lines(bronze_from_lines(lines.join(files, "source_path", "left_semi")), BACKFILL_RUN_ID)
    new = keep(spark, timeseries.daily_rollup(quality.clean_rows(parsed)), f"{out}/new_daily")

    before = stored("daily", _DAILY)
    daily = keep(spark, timeseries.daily_rollup(before.unionByName(new)), f"{out}/daily")
    again = labels_of(daily, affected_stretches(before, new))
    labelled = stored("labelled", again.schema)
    was = labelled.select(F.struct(*LABEL_COLUMNS).alias("was"), F.col(KEY).alias("_key"), F.col(DATE).alias("_date"))
    both = again.join(was, (F.col(KEY) == F.col("_key")) & (F.col(DATE) == F.col("_date")), "left")
    changes = both.filter(~F.struct(*LABEL_COLUMNS).eqNullSafe(F.col("was"))).select(
        *LABEL_COLUMNS, F.when(F.col("was").isNull(), "added").otherwise("changed").alias("change"),
        F.col("was.churn").alias("old_churn"),
    )
    changes = keep(spark, changes, f"{out}/changes")
    stay = labelled.join(changes.select(KEY, DATE), [KEY, DATE], "left_anti").select(LABEL_COLUMNS)
    keep(spark, stay.unionByName(changes.select(LABEL_COLUMNS)), f"{out}/labelled")
    keep(spark, covered.unionByName(files), f"{out}/files")
    replace_table(spark.createDataFrame([(out,)], "tables string"), f"{root}/state")
    return changes


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled table that :func:`update_labels` keeps under ``root``."""
    state = spark.read.parquet(latest_version(spark, f"{root}/state")).first()
    return spark.read.parquet(f"{state.tables}/labelled")


def label_changes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Which labels the files that arrived after ``as_of`` add or change.

    The default is 14 days before the latest arrival. The labels are kept
    under ``out_dir``.
    """
    lines, root = log_lines(spark, data_dir), output_dir(spark, out_dir, "labels")
    if as_of is None:
        latest = lines.agg(F.max("arrived_at")).first()[0]
        as_of = latest and latest - timedelta(days=14)
    if as_of is not None:
        update_labels(spark, lines, root, as_of)
    return update_labels(spark, lines, root)


_OLD_SQL = REFRESH_LABELS_SQL.replace(
    "FROM log_lines",
    "FROM (SELECT * FROM log_lines WHERE source_path IN (SELECT source_path FROM log_lines GROUP BY source_path "
    "HAVING MIN(arrived_at) <= (SELECT MAX(arrived_at) - INTERVAL 14 DAY FROM log_lines)))",
)
LABEL_CHANGES_SQL = (
    f"WITH now AS ({REFRESH_LABELS_SQL}), was AS ({_OLD_SQL}), "
    f"moved AS (SELECT {', '.join(LABEL_COLUMNS)} FROM now EXCEPT SELECT {', '.join(LABEL_COLUMNS)} FROM was) "
    "SELECT moved.*, CASE WHEN was.domain_code IS NULL THEN 'added' ELSE 'changed' END AS change, was.churn AS old_churn "
    "FROM moved LEFT JOIN was USING (domain_code, event_date)"
)
