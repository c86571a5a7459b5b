"""Merged tables hold the same rows in fewer files."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from viewpulse.streaming import compaction
from viewpulse.streaming.layout import Layout


def _write(spark, layout, name):
    schema, partition_by = compaction.TABLES[name]
    values = {
        "value": F.concat(F.lit("line "), F.col("id") % 40), "_source_path": F.lit("/a"), "domain_code": F.lit("qv"),
        "count_views": F.col("id") % 7, "event_date": F.expr("date_add(date'2024-10-01', cast(id % 3 as int))"),
    }
    rows = spark.range(0, 600, 1, 12).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(layout.table(name))


@pytest.mark.parametrize("target_size,most", [(1 << 27, 1), (2000, 12)])
def test_same_rows_in_fewer_files(spark, scratch, target_size, most):
    layout = Layout(spark, scratch)
    for name in compaction.TABLES:
        _write(spark, layout, name)
    report = compaction.merge_small_files(spark, layout, target_size).collect()
    assert Counter(r.table_name for r in report) == {"bronze": 1, "clean": 3}
    assert all(r.files_before == 12 and 1 <= r.files_after <= most for r in report)
    assert {(r.table_name, r.row_count) for r in report} == {("bronze", 600), ("clean", 200)}
    for name, (schema, _) in compaction.TABLES.items():
        old, new = (
            Counter(map(tuple, spark.read.schema(schema).parquet(layout.table(t)).collect())) for t in (name, f"{name}_merged")
        )
        assert old == new


@pytest.mark.parametrize("tasks", [1, 3, 50])
def test_files_come_near_the_target_size(spark, scratch, tasks):
    layout = Layout(spark, scratch)
    rows = spark.range(0, 40000, 1, 80).select(
        F.sha2(F.col("id").cast("string"), 256).alias("value"), F.lit(None).cast("timestamp").alias("_ingested_at"), F.lit("/a").alias("_source_path")
    )
    rows.write.parquet(layout.table("bronze"))
    before, target = spark.conf.get("spark.sql.shuffle.partitions"), 100_000
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        compaction.merge_files(spark, layout, "bronze", target)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    folder = layout.table("bronze_merged")
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(sizes) > 20 and all(target / 2 < size < 2 * target for size in sizes)


def test_tables_without_rows(spark, scratch):
    assert compaction.merge_small_files(spark, Layout(spark, scratch)).count() == 0
