"""Delete runs of lines that occur earlier in the corpus.

Lines are numbered by content, and each document is a sequence of numbers. A
suffix array over all sequences is built by prefix doubling: suffixes are
ranked by their first line, then by their first two, four and so on, each
time by sorting pairs of the ranks before. Suffixes that share a prefix stand
next to each other in that order. Two ranks that overlap name the interval of
suffixes with a common prefix of any length, so a run of lines and its copies
are one interval. Of each, the first occurrence stays.

Only suffixes whose prefix still repeats are ranked on, and prefixes are no
longer than it takes to reach ``least_words`` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.common import bound, stored, text_of, unused
from viewpulse.llm.mixing import word_count


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """The lines with words: document, version of its text, place, content."""
    lines = docs.select(
        F.col("doc_id").alias("doc"),
        F.xxhash64(text_of("text")).alias("version"),
        F.posexplode(F.split(text_of("text"), "\n")).alias("line", "content"),
    )
    sized = lines.select(
        "doc", "version", "line", word_count(F.col("content")).alias("words"),
        F.xxhash64("content").alias("c1"), F.xxhash64(F.lit(1), "content").alias("c2"),
    ).filter("words > 0")
    text = Window.partitionBy("doc", "version").orderBy("line")
    return (
        sized.repartition("doc", "version")
        .dropDuplicates(["doc", "version", "line"])
        .withColumn("at", F.row_number().over(text))
        .withColumn("upto", F.sum("words").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    )


def _ranked(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Rank suffixes by ``key`` where at least two agree; drop the others.

    Sorted range partitions number the distinct keys in ascending order.
    """
    keys = suffixes.groupBy(*key).count().filter("count > 1").select(*key)
    order = stored(
        keys.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("rank", F.monotonically_increasing_id()),
        "order",
    )
    return stored(suffixes.join(order, key).select("doc", "version", "at", "rank"), "ranks")


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc``, ``version`` and ``line``, a number from 0, of lines to delete.

    A line is deleted if it belongs to a run of lines with at least
    ``least_words`` words that also occurs earlier: in a document with a
    smaller id, or further up in the same one. Lines without words are passed
    over. ``version`` tells texts with the same id apart; rows that share both
    count once.
    """
    lines = stored(_numbered_lines(docs), "lines")
    text = Window.partitionBy("doc", "version")
    before = F.col("upto") - F.col("words")
    ahead = text.orderBy("before").rangeBetween(0, least_words - 1)
    behind = text.orderBy("upto").rangeBetween(1 - least_words, 0)
    # The shortest runs with enough words that start, or end, at each line.
    placed = lines.withColumn("before", before).select(
        "doc", "version", "at", "before", "upto",
        F.count("*").over(ahead).alias("next"), F.max("upto").over(ahead).alias("reach"),
        F.count("*").over(behind).alias("last"), F.min("before").over(behind).alias("from"),
    )
    starts = placed.filter(F.col("reach") - F.col("before") >= least_words).select("doc", "version", "at", F.col("next").alias("length"))
    ends = placed.filter(F.col("upto") - F.col("from") >= least_words).select(
        "doc", "version", (F.col("at") - F.col("last") + 1).alias("at"), F.col("last").alias("length")
    )
    runs = starts.unionByName(ends).withColumn("level", F.floor(F.log2(F.col("length") + 0.5)).cast("int"))

    ranks = _ranked(lines, ["c1", "c2"])
    found = None
    for level in range(max(least_words, 1).bit_length()):
        if level:
            later = ranks.select("doc", "version", (F.col("at") - (1 << (level - 1))).alias("at"), F.col("rank").alias("then"))
            ranks = _ranked(ranks.withColumnRenamed("rank", "first").join(later, ["doc", "version", "at"]), ["first", "then"])
        shift = F.col("length") - (1 << level)
        here = (
            runs.filter(F.col("level") == level)
            .join(ranks.withColumnRenamed("rank", "first"), ["doc", "version", "at"])
            .withColumn("start", F.col("at"))
            .withColumn("at", F.col("at") + shift)
            .join(ranks.withColumnRenamed("rank", "then"), ["doc", "version", "at"])
            .select("doc", "version", "start", "length", "first", "then")
        )
        found = here if found is None else found.unionByName(here)
    found = stored(found.distinct(), "runs")
    interval = ["length", "first", "then"]
    place = F.struct("doc", "version", "start")
    first = found.groupBy(*interval).agg(F.min(place).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    later = found.join(first, interval).filter(place != F.col("kept"))
    covered = later.select("doc", "version", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    return lines.join(covered, ["doc", "version", "at"]).select("doc", "version", "line")


def drop_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_runs` finds.

    Adds ``deleted_lines``, their numbers from 0. A text that loses all its
    lines becomes empty; a NULL text stays NULL.
    """
    gone = (
        repeated_runs(docs, least_words).groupBy("doc", "version").agg(F.array_sort(F.collect_set("line")).alias("deleted"))
    )
    same = docs["doc_id"].eqNullSafe(gone["doc"]) & (F.xxhash64(text_of("text")) == gone["version"])
    name = unused(docs, "deleted_lines")

    def left(lines: Column) -> Column:
        """The stretches before, between and after deleted lines."""
        begin = lambda i: F.coalesce(F.get(F.col(name), i - 1) + 1, F.lit(0))
        end = lambda i: F.coalesce(F.get(F.col(name), i), F.size(lines))
        stretch = lambda i: F.slice(lines, begin(i) + 1, end(i) - begin(i))
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(name)), stretch))

    rows = docs.join(gone, same, "left").drop("doc", "version").withColumnRenamed("deleted", name)
    return rows.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(bound(F.split("text", "\n"), left), "\n"))).withColumn(
        name, F.coalesce(name, F.array().cast("array<int>"))
    )
