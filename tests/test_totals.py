"""Totals per batch: merged in levels, each batch counted once."""

from __future__ import annotations

from datetime import date

from viewpulse.streaming import totals


def test_a_thousand_batches_are_read_from_few_folders():
    merged = lambda level, at: True
    for count in (1, 9, 10, 999, 1000, 1001, 12345):
        parts = totals.cover(range(count), merged)
        assert len(parts) <= 9 * len(str(count))
        assert [b for level, at in parts for b in range(at, at + 10**level)] == list(range(count))
    assert totals.cover(range(-1, 25), lambda level, at: at == 10) == [
        (0, -1), *[(0, b) for b in range(10)], (1, 10), *[(0, b) for b in range(20, 25)]
    ]
    assert totals.cover([], merged) == []


def test_merged_batches_add_up_and_repeats_change_nothing(spark, scratch):
    add = totals.add_totals(scratch, fan=3)
    batch = lambda i: spark.createDataFrame([("a", date(2025, 1, 1), 1), (f"d{i}", date(2025, 1, 2), i)], totals.SCHEMA)
    read = lambda: {(r[0], r[1].day): r[2] for r in totals.read_totals(spark, scratch, fan=3).collect()}
    assert read() == {}
    for i in range(14):
        add(batch(i), i)
        if i % 3 == 0:
            add(batch(i), i)
    want = {("a", 1): 14} | {(f"d{i}", 2): i for i in range(14)}
    assert read() == want
    folders = {f.rsplit("/", 1)[0] for f in totals.read_totals(spark, scratch, fan=3).inputFiles()}
    assert len(folders) == 4  # 0 to 8, 9 to 11, 12, 13
    # Readers that know nothing of the merged tables see each batch once, too.
    assert totals.daily_rollup(spark.read.schema(totals.SCHEMA).parquet(scratch)).count() == len(want)
