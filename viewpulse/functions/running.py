"""Exact running sums over a global order without a single-task window.

A window ordered over a whole group (``Window.partitionBy(g).orderBy(x)``)
runs every row of the group in one task. When one group holds a large share
of the data (a model version, a class label) that task becomes the job. The
helper below cuts each group's order into range buckets of about equal size,
runs the window inside each bucket, and adds the sum of all earlier buckets,
taken from a small per-bucket total table. The result is exact.

Bucket bounds come from ``percentile_approx`` (a mergeable sketch, so the
bound computation is a map-side-combined aggregate) unless the caller passes
a bucket column that is already monotone in the order, such as the top bits
of a uniform hash. A key's bucket is found by binary search over the bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def quantile_bucket(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    buckets: int = DEFAULT_BUCKETS,
    name: str = "_bucket",
) -> DataFrame:
    """Add ``name``: the approximate-quantile bucket of numeric ``key``.

    The bucket is a non-decreasing function of ``key`` within each group, so
    equal keys share a bucket and bucket order follows key order. Buckets hold
    about ``1 / buckets`` of a group's rows each.
    """
    if buckets <= 1:
        return df.withColumn(name, F.lit(0))
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    keys = list(group_cols)
    if not keys:
        # One set of bounds for the whole input, joined on a constant key.
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(key), probs, 10000).alias("_bounds")
    )
    out = bucket_below(df.join(F.broadcast(bounds), keys, "left"), "_bounds", key, buckets - 1, name)
    return out.drop("_bounds", "_all")


def text_bucket(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS, name: str = "_bucket") -> DataFrame:
    """Add ``name``: the bucket of string ``key`` in the order of whole strings.

    Like :func:`quantile_bucket`, for which strings have no quantiles. The
    bounds are even steps through a sample: of the keys in each of
    ``16 * buckets`` hash classes, the one with the smallest second hash. Long
    common prefixes therefore don't crowd a bucket.
    """
    if buckets <= 1:
        return df.withColumn(name, F.lit(0))
    picked = df.groupBy(F.pmod(F.xxhash64(key), F.lit(16 * buckets)).alias("_class")).agg(
        F.min_by(key, F.xxhash64(F.lit(1), key)).alias("_pick")
    )
    sample = picked.agg(F.array_sort(F.collect_list("_pick")).alias("_sample"))
    step = lambda i: F.get(F.col("_sample"), F.floor(i * F.size("_sample") / buckets).cast("int"))
    bounds = sample.select(F.transform(F.sequence(F.lit(1), F.lit(buckets - 1)), step).alias("_bounds"))
    return bucket_below(df.join(F.broadcast(bounds)), "_bounds", key, buckets - 1, name).drop("_bounds")


def bucket_below(df: DataFrame, bounds: str, key: str, size: int, name: str) -> DataFrame:
    """Add ``name``: how many of the ``size`` sorted ``bounds`` lie below ``key``.

    A binary search written as one column step per halving, so a row costs
    ``log2(size)`` comparisons rather than one per bound. Each step reads the
    previous one, and Catalyst keeps such steps as separate projections
    instead of inlining (and repeating) them.
    """
    step = 1
    while step * 2 <= size:
        step *= 2
    pos = "_pos"
    out = df.withColumn(pos, F.lit(0))
    while step >= 1:
        probe = F.col(pos) + F.lit(step)
        below = (probe <= F.lit(size)) & (F.element_at(F.col(bounds), probe) < F.col(key))
        out = out.withColumn(pos, F.when(below, probe).otherwise(F.col(pos)))
        step //= 2
    return out.withColumnRenamed(pos, name)


def cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sums: Mapping[str, str | Column],
    bucket: str,
) -> DataFrame:
    """Running sums of ``sums`` (name -> value) along ``order_cols``.

    ``bucket`` names a column that is non-decreasing along ``order_cols``
    within each group (see :func:`quantile_bucket`). Each output column
    ``name`` holds the sum of its value over all rows of the group up to and
    including the current one in that order. ``order_cols`` must order the
    rows of a group totally for the result to be deterministic.
    """
    g = list(group_cols)
    values = {n: (F.col(v) if isinstance(v, str) else v) for n, v in sums.items()}
    df = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])

    totals = df.groupBy(*g, bucket).agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values]
    )
    before = (
        Window.partitionBy(*g)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *g,
        bucket,
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    inside = (
        Window.partitionBy(*g, bucket)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = df.join(offsets, [*g, bucket], "left")
    return out.select(
        *[c for c in df.columns if not c.startswith("_v_")],
        *[(F.sum(f"_v_{n}").over(inside) + F.col(f"_o_{n}")).alias(n) for n in values],
    )


def hash_bucket(h: Column, bits: int = 8) -> Column:
    """Top ``bits`` of a signed 64-bit hash, as a bucket that rises with it."""
    return F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))
