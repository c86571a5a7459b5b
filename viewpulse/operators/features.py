"""Model features from labelled rows: calendar parts, codes, weights, folds.

Two steps need a global order: the label-encoding dictionary (codes in
sorted string order) and stratified folds (a seeded shuffle within each
class). Both use the bucketed running sums of
:mod:`viewpulse.functions.running`, so no step ranks a whole class or the
whole dictionary in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from viewpulse.functions.running import cumulative_sums, hash_bucket, text_bucket

KEY, DATE = "domain_code", "event_date"
FUTURE_COLUMNS = [*[f"views_plus_{i}" for i in range(1, 8)], "min_views_future"]
CALENDAR_PARTS = ("year", "month", "day", "dayofweek", "quarter", "is_weekend")
FEATURES = [
    "domain_code", "count_views", "avg_views_past_3d", "threshold",
    *[f"event_date_{p}" for p in CALENDAR_PARTS],
]
LABEL = "churn"


def drop_future_columns(df: DataFrame) -> DataFrame:
    """Remove the seven look-ahead values and their minimum (label leakage)."""
    return df.drop(*FUTURE_COLUMNS)


def calendar_parts(d: Column, name: str) -> list[Column]:
    """Year, month, day, weekday (Monday = 0), quarter and weekend flag."""
    return [
        F.year(d).alias(f"{name}_year"),
        F.month(d).alias(f"{name}_month"),
        F.dayofmonth(d).alias(f"{name}_day"),
        F.weekday(d).alias(f"{name}_dayofweek"),
        F.quarter(d).alias(f"{name}_quarter"),
        F.when(d.isNull(), F.lit(None)).when(F.weekday(d) >= 5, 1).otherwise(0).cast("int").alias(f"{name}_is_weekend"),
    ]


def calendar_features(df: DataFrame, columns: Sequence[str] = (DATE,)) -> DataFrame:
    """Replace each date column by its six calendar parts, placed after the
    other columns.

    Text columns are read with ``try_cast``, so a value that is not a date
    gives NULL in all six parts.
    """
    kept = [F.col(c) for c in df.columns if c not in columns]
    parts = []
    for c in columns:
        field = df.schema[c].dataType
        d = F.col(c) if isinstance(field, DateType) else F.col(c).try_cast("date")
        parts.extend(calendar_parts(d, c))
    return df.select(*kept, *parts)


def code_dictionary(df: DataFrame, column: str = KEY, buckets: int = 64) -> DataFrame:
    """Codes 0..n-1 for the distinct values of ``column`` in sorted order.

    Output: ``<column>_original`` and ``code``. Sorting is by code point,
    case-sensitive, without trimming. The rank is a running count inside
    ranges of whole strings plus the counts of the ranges before.
    """
    distinct = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keyed = text_bucket(distinct, "_v", buckets)
    ranked = cumulative_sums(keyed, [], [F.col("_v")], {"_rank": F.lit(1)}, "_bucket")
    return ranked.select(
        F.col("_v").alias(f"{column}_original"), (F.col("_rank") - 1).cast("long").alias("code")
    )


def encode_labels(df: DataFrame, dictionary: DataFrame, column: str = KEY) -> DataFrame:
    """Replace ``column`` by its code from the dictionary (a dimension)."""
    d = dictionary.select(F.col(f"{column}_original").alias("_orig"), F.col("code"))
    joined = df.join(d, df[column] == d["_orig"], "left")
    return joined.select(*[F.col("code").alias(column) if c == column else F.col(c) for c in df.columns])


def decode_labels(df: DataFrame, dictionary: DataFrame, column: str = KEY) -> DataFrame:
    """Add ``<column>_original`` from the code in ``column``."""
    d = dictionary.select(F.col("code").alias("_code"), F.col(f"{column}_original"))
    return df.join(d, df[column] == d["_code"], "left").drop("_code")


def model_features(labelled: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The 10 features and the label: encoded domain, view level, threshold
    and six calendar parts. Look-ahead columns are dropped."""
    rows = drop_future_columns(labelled).select(KEY, "count_views", "avg_views_past_3d", "threshold", DATE, LABEL)
    rows = calendar_features(encode_labels(rows, dictionary))
    return rows.select(*FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def class_balance(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """Positive and negative counts and the weight ``neg / max(pos, 1)``."""
    agg = labelled.agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    return agg.withColumn(
        "pos_weight", F.col("neg").cast("double") / F.greatest(F.col("pos"), F.lit(1)).cast("double")
    )


def stratified_folds(
    df: DataFrame,
    k: int = 5,
    seed: int = 42,
    label: str = LABEL,
    keys: Sequence[str] = (KEY, DATE),
    name: str = "fold",
) -> DataFrame:
    """Assign rows to ``k`` shuffled folds that keep the class ratio.

    Rows of each class are ordered by a seeded hash of their key and dealt
    round-robin, so within a class fold sizes differ by at most one. The
    assignment depends only on the keys and the seed, not on input order or
    partitioning. Ranking uses the top hash bits as buckets: a uniform
    hash keeps buckets even however large a class is.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    rows = df.withColumn("_h", h).withColumn("_bucket", hash_bucket(F.col("_h"), 8))
    ranked = cumulative_sums(
        rows, [label], [F.col("_h"), *[F.col(c) for c in keys]], {"_rank": F.lit(1)}, "_bucket"
    )
    return ranked.withColumn(name, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_bucket", "_rank")
