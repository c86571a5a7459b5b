"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate until the links no longer change:
every node ends up linked to the smallest node of its component. Each step
only takes minima per node and joins them back, so no component or
neighbourhood is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import stored


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """Add ``low``: the smallest node among ``a`` and everything it is linked to."""
    low = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return pairs.join(low, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        _towards_minimum(both)
        .filter("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    near = _towards_minimum(links)
    return (
        near.select("a", F.col("low").alias("b"))
        .unionByName(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        .filter("a != b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that a link touches.

    ``links`` has two columns of longs, in either order and with repeats;
    ``component`` is the smallest node that can be reached. NULLs and links
    from a node to itself are ignored. An empty table gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct(),
        "links",
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
