"""The model jobs end to end, on a small daily table with few boosting rounds."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

import pytest

from tests.compare import assert_same
from viewpulse.plans import modelling
from viewpulse.plans.common import daily_history


def _days(first: int, last: int) -> list[tuple]:
    """Made-up series: steady domains, and some that dip now and then."""
    rows = []
    for domain in range(8):
        rng = random.Random(domain)
        for day in range(last):
            dip = domain % 2 and day % 11 > 7
            views = rng.randint(1, 9) if dip else rng.randint(80, 120)
            if day >= first and day < last - domain:
                rows.append((f"d{domain}", date(2024, 1, 1) + timedelta(days=day), views))
    return rows


def _write(spark, folder: str, rows: list[tuple], mode: str = "overwrite") -> None:
    schema = "domain_code string, event_date date, count_views long"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/daily_history.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("daily"))
    _write(spark, path, _days(0, 70))
    return path


def test_new_days_start_a_new_run(spark, scratch):
    _write(spark, scratch, _days(0, 20))
    first = modelling.current_run(spark, scratch)
    assert modelling.current_run(spark, scratch) is first
    before = first.training().count()
    _write(spark, scratch, [("new", date(2024, 3, d), 5) for d in range(1, 6)], "append")
    assert modelling.current_run(spark, scratch).training().count() == before + 3


def test_leakage_report(spark, folder, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert_same(modelling.feature_leakage_report(spark, d), modelling.FEATURE_LEAKAGE_REPORT_SQL, d)
