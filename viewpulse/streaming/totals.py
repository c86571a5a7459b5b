"""Daily totals per micro-batch, merged in levels as they grow in number.

Every batch keeps its totals in ``batch=<id>``. Whenever ``FAN`` batches are
complete, their sum is written once more as a single table of level 1; ``FAN``
of those become one of level 2, and so on. A reader takes the largest merged
tables that are finished and the few batches behind them, so after a thousand
batches it opens about a dozen folders, not a thousand.

Nothing written before is changed or removed: a reader that has started keeps
its files, and a merge that stops midway is not read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from viewpulse.operators.timeseries import daily_rollup
from viewpulse.streaming.layout import child_numbers, exists

FAN = 10
SCHEMA = StructType([
    StructField("domain_code", StringType()), StructField("event_date", DateType()), StructField("count_views", LongType()),
])


def _merged(path: str, level: int, first: int) -> str:
    # Spark passes over names with an underscore when it lists the table's folder.
    return f"{path}/_merged/level-{level}/from-{first}"


def cover(batches: Collection[int], finished: Callable[[int, int], bool], fan: int = FAN) -> list[tuple[int, int]]:
    """The fewest (level, first batch) that hold every one of ``batches`` once.

    Level 0 is a batch of its own. ``finished`` tells whether a merged table
    is there.
    """
    parts, at, end = [], 0, max(batches, default=-1) + 1
    parts += [(0, b) for b in sorted(batches) if b < 0]
    present = set(batches)
    while at < end:
        level = 0
        while at % fan ** (level + 1) == 0 and at + fan ** (level + 1) <= end:
            level += 1
        while level and not finished(level, at):
            level -= 1
        if level or at in present:
            parts.append((level, at))
        at += fan**level
    return parts


def _folders(spark: SparkSession, path: str, fan: int, first: int | None = None, end: int | None = None) -> list[str]:
    """What to read for all batches, or for those from ``first`` up to ``end``."""
    ids = child_numbers(spark, path, "batch=")
    if first is not None:
        ids = [b for b in ids if first <= b < end]
    done = lambda level, at: exists(spark, f"{_merged(path, level, at)}/_SUCCESS")
    if first:
        parts = [(level, at + first) for level, at in cover([b - first for b in ids], lambda k, at: done(k, at + first), fan)]
    else:
        parts = cover(ids, done, fan)
    return [_merged(path, level, at) if level else f"{path}/batch={at}" for level, at in parts]


def read_totals(spark: SparkSession, path: str, fan: int = FAN) -> DataFrame:
    """Total views per domain and day over all batches written under ``path``."""
    return daily_rollup(spark.read.schema(SCHEMA).parquet(*(_folders(spark, path, fan) or [path])))


def add_totals(path: str, fan: int = FAN) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that adds a batch's daily totals.

    A batch that is repeated after a failure writes the same totals in the
    same place, so views are neither lost nor counted twice. Only batches
    before the current one are merged, as those can't be repeated any more.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        level = 1
        while batch_id and batch_id % fan**level == 0:
            first = batch_id - fan**level
            target = _merged(path, level, first)
            if not exists(spark, f"{target}/_SUCCESS"):
                parts = _folders(spark, path, fan, first, batch_id)
                if parts:
                    daily_rollup(spark.read.schema(SCHEMA).parquet(*parts)).write.mode("overwrite").parquet(target)
            level += 1
        daily_rollup(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return add
