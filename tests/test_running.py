"""Buckets of ordered keys: lookup by binary search, and ranges of strings."""

from __future__ import annotations

import bisect
import random

from viewpulse.functions.running import bucket_below, text_bucket


def test_bucket_below_matches_bisect(spark):
    rng = random.Random(1)
    for size in (1, 2, 3, 7, 8, 255):
        bounds = sorted(rng.random() for _ in range(size))
        bounds[size // 2] = bounds[max(0, size // 2 - 1)]  # a repeated bound
        bounds.sort()
        keys = [rng.random() for _ in range(200)] + bounds + [-1.0, 2.0]
        df = spark.createDataFrame([(k, bounds) for k in keys], "k double, b array<double>")
        got = [r.n for r in bucket_below(df, "b", "k", size, "n").collect()]
        assert got == [bisect.bisect_left(bounds, k) for k in keys]


def test_text_buckets_follow_whole_strings(spark):
    # All keys share a long prefix, so only their ends tell them apart.
    keys = [f"{'common.prefix.' * 3}{i:05d}" for i in range(4000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r.k, r.n) for r in text_bucket(df, "k", 16, "n").collect())
    buckets = [n for _, n in got]
    assert buckets == sorted(buckets) and set(buckets) == set(range(16))
    assert max(buckets.count(n) for n in set(buckets)) < 3 * 4000 / 16
    assert text_bucket(df.limit(0), "k", 16, "n").count() == 0
    assert [r.n for r in text_bucket(df.limit(1), "k", 4, "n").collect()] == [0]
