"""Table writers: published tables keep old columns; partitioned rebuilds."""

from __future__ import annotations

import os

import pytest

from viewpulse.sources.tables import latest_version, publish_table, read_table, replace_table
from viewpulse.streaming.layout import Layout


def test_publish_accepts_new_columns(spark, scratch):
    path = os.path.join(scratch, "predictions")
    publish_table(spark, spark.createDataFrame([(1, "x")], "a long, b string"), path, name="published_predictions")
    assert spark.table("published_predictions").first().asDict() == {"a": 1, "b": "x"}
    publish_table(spark, spark.createDataFrame([(2, 0.5)], "a long, c double"), path, name="published_predictions")
    want = [{"a": 2, "c": 0.5, "b": None}]
    assert [r.asDict() for r in spark.read.parquet(latest_version(spark, path)).collect()] == want
    assert [r.asDict() for r in spark.table("published_predictions").collect()] == want
    assert read_table(spark, "database:default", "published_predictions").count() == 1
    spark.sql("DROP VIEW published_predictions")


def test_a_stopped_write_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "daily")
    assert latest_version(spark, path) is None
    old = replace_table(spark.range(5), path)
    failing = spark.range(0, 100, 1, 4).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing, path)
    assert latest_version(spark, path) == old and spark.read.parquet(old).count() == 5
    os.makedirs(os.path.join(path, "v000007", "_temporary"))  # Left by a process that was killed.
    assert latest_version(spark, path) == old
    # Readers of the old version go on while the table is replaced from itself.
    new = replace_table(spark.read.parquet(old).where("id < 3"), path)
    assert latest_version(spark, path) == new and spark.read.parquet(new).count() == 3
    assert spark.read.parquet(old).count() == 5


def test_partitioned_rebuild_writes_one_file_per_date(spark, scratch):
    df = spark.range(200).selectExpr("CAST(id % 5 AS STRING) AS k", "date_add(DATE'2025-01-01', CAST(id % 3 AS INT)) AS d")
    path = replace_table(df.repartition(8), os.path.join(scratch, "daily"), ["d"])
    parts = [part for part in os.listdir(path) if part.startswith("d=")]
    assert len(parts) == 3
    for part in parts:
        assert len([f for f in os.listdir(os.path.join(path, part)) if f.endswith(".parquet")]) == 1


def test_layout_generations(spark, scratch):
    layout = Layout(spark, scratch)
    first = layout.table("bronze")
    layout.reset("bronze")
    assert layout.table("bronze") != first and layout.checkpoint("bronze").endswith(".v1")
