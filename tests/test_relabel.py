"""Labels after late files: equal to a full rebuild, and only what changed."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewpulse.operators import churn, timeseries
from viewpulse.plans import relabel

DAILY = "domain_code string, event_date date, count_views long"


def _rows(df):
    return sorted(map(tuple, df.select(relabel.LABEL_COLUMNS).collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_relabelled_stretches_equal_a_full_rebuild(spark, seed):
    rng = random.Random(seed)
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    old = [(f"d{k}", day(n), rng.randint(0, 50)) for k in range(12) for n in sorted(rng.sample(range(30, 90), rng.randint(1, 40)))]
    new = [(f"d{k}", day(rng.randint(0, 130)), rng.randint(0, 50)) for k in range(0, 16, 2) for _ in range(rng.randint(1, 3))]
    old, new = (timeseries.daily_rollup(spark.createDataFrame(rows, DAILY)).checkpoint() for rows in (old, new))
    daily = timeseries.daily_rollup(old.unionByName(new))
    before, after = (churn.label_churn(timeseries.fill_gaps(d)).checkpoint() for d in (old, daily))
    stretches = relabel.affected_stretches(old, new).checkpoint()
    again = relabel.labels_of(daily, stretches)
    covers = (F.col("s.domain_code") == F.col("l.domain_code")) & F.col("l.event_date").between(F.col("s.first"), F.col("s.last"))
    assert _rows(again) == _rows(after.alias("l").join(stretches.alias("s"), covers, "left_semi"))
    # No label outside the stretches has changed.
    rest = [d.alias("l").join(stretches.alias("s"), covers, "left_anti") for d in (before, after)]
    assert _rows(rest[0]) == _rows(rest[1])
    assert again.count() < after.count()


def _lines(spark, files: dict[str, tuple[int, list[str]]]):
    rows = [(f"/l/projectviews-{name}", line, datetime(2024, 10, arrived)) for name, (arrived, lines) in files.items() for line in lines]
    return spark.createDataFrame(rows, "source_path string, value string, arrived_at timestamp")


def test_each_file_counts_once(spark, scratch):
    files = {f"202410{d:02d}-000000": (d + 1, [f"qv - {100 + d} 0", f"de - {d} 0"]) for d in range(1, 20) if d != 9}
    first = relabel.update_labels(spark, _lines(spark, files), scratch, datetime(2024, 10, 15))
    assert {r.change for r in first.collect()} == {"added"}
    rest = relabel.update_labels(spark, _lines(spark, files), scratch)
    assert {r.change for r in rest.collect()} == {"added", "changed"}
    assert relabel.update_labels(spark, _lines(spark, files), scratch).count() == 0
    files["20241009-000000"] = (25, ["qv - 5000 0"])
    late = relabel.update_labels(spark, _lines(spark, files), scratch).collect()
    assert {(r.domain_code, r.change) for r in late} == {("qv", "changed")}
    assert {r.event_date.day for r in late} == set(range(2, 13))
    whole = relabel.update_labels(spark, _lines(spark, files), f"{scratch}/again")
    assert _rows(relabel.current_labels(spark, scratch)) == _rows(whole)


def test_changes_of_the_last_two_weeks(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert_same(relabel.label_changes(spark, d), relabel.LABEL_CHANGES_SQL, d)
