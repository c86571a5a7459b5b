"""Mixes: targets, words taken per source, repeats and shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewpulse.llm import mixing


def _docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{min(i % 9, 3)}", 0) for i in range(900)]
    rows += [(900, None, None, 0), (901, "one two", None, 0), (902, "", "s9", 0), (903, "w " * 20000, "s0", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix_plan int")


def test_targets_stop_at_three_times_the_size():
    got = mixing.targets({"a": 10, "b": 1000, "c": 500}, {"a": 3, "b": 1, "c": 1})
    assert got == {"a": 30, "b": 740, "c": 740}
    assert mixing.targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_sources_come_near_their_targets(spark):
    docs = _docs(spark)
    rows = mixing.mixed_sizes(docs).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and len(rows) == docs.count()
    by = rows.merge(docs.select("doc_id", "source").toPandas()).fillna({"source": "none"}).groupby("source")
    assert (by["size"].sum() == by["source_size"].first()).all()
    assert by["target"].first().sum() == pytest.approx(rows["size"].sum())
    assert ((by["taken"].sum() - by["target"].first()).abs() <= 50).drop("s0").all()
    again = mixing.mixed_sizes(docs.repartition(3)).toPandas()
    assert dict(zip(rows.doc_id, rows.taken)) == dict(zip(again.doc_id, again.taken))


@pytest.mark.parametrize("seed", range(4))
def test_short_documents_fill_the_target_beside_a_very_long_one(spark, seed):
    # "a" has 4,000 words in one document and 6,000 in short ones; both share 15,000 by weight.
    rows = [(i, "w " * (1 + i % 5), "a") for i in range(2000)] + [(2000, "w " * 4000, "a"), (2001, "w " * 5000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mixed_sizes(docs, {"a": 1, "b": 2}, seed).toPandas().merge(docs.select("doc_id", "source").toPandas())
    taken = taken[taken["source"] == "a"]
    assert taken["target"].iloc[0] - 1 < taken["taken"].sum() <= taken["target"].iloc[0]


def test_mix_repeats_what_the_plan_takes(spark):
    docs = _docs(spark)
    taken = {r.doc_id: r.taken // r.size for r in mixing.mixed_sizes(docs).filter("size > 0").collect()}
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert {i: counts.get(i, 0) for i in taken} == taken
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_words_are_counted_in_the_written_mix(spark):
    docs = _docs(spark).union(_docs(spark).filter("doc_id < 5"))
    rows = mixing.mixed_sizes(docs)
    assert any("/mix-" in path for path in rows.inputFiles())
    assert rows.count() == docs.count()
    taken = rows.agg({"taken": "sum"}).first()[0]
    assert taken == mixing.mixed(docs).select(mixing.word_count(F.col("text")).alias("n")).agg({"n": "sum"}).first()[0]


def test_quotas_are_split_without_rest():
    blocks = np.array([5, 0, 1000, 77])
    quotas = mixing.shard_quotas(blocks, 7, 1)
    assert (quotas.sum(axis=1) == blocks).all() and np.ptp(quotas.sum(axis=0)) <= 3
