"""A month of the daily-totals store is replaced whole, and nothing else is touched."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetide.plans import silver
from pagetide.sources import store

TOTALS = "date date, page_title string, daily_views long"


def _files(root, month="03"):
    return {str(p) for p in root.rglob("*.parquet") if f"month={month}" not in str(p)}


def test_second_merge_keeps_all_other_files(spark, small_dir, tmp_path):
    root = tmp_path / "silver"
    first = sorted(map(tuple, silver.silver_merge(spark, small_dir, silver_root=str(root)).collect()), key=str)
    before = _files(root)
    again = sorted(map(tuple, silver.silver_merge(spark, small_dir, silver_root=str(root)).collect()), key=str)
    assert before and _files(root) == before
    assert first == again


@pytest.mark.parametrize("stop_at", ["stage_days", "rename"])
def test_stopped_replacement_leaves_the_old_month_readable(spark, tmp_path, monkeypatch, stop_at):
    root = str(tmp_path / "silver")
    old = spark.createDataFrame([(dt.date(2026, 3, 1), "A", 1), (dt.date(2026, 3, 2), "A", 2)], TOTALS)
    new = spark.createDataFrame([(dt.date(2026, 3, 2), "A", 7)], TOTALS)
    store.replace_month(spark, old, root, 2026, 3)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store if stop_at == "stage_days" else store.FileSystem, stop_at, stop)
        with pytest.raises(RuntimeError):
            store.replace_month(spark, new, root, 2026, 3)
    assert sorted(r.daily_views for r in store.read_silver(spark, root).collect()) == [1, 2]
    open_reader = store.read_silver(spark, root)
    store.replace_month(spark, new, root, 2026, 3)
    assert [r.daily_views for r in store.read_silver(spark, root).collect()] == [7]
    assert open_reader.count() == 2
    store.replace_day(spark, old.where("daily_views = 1"), root, 2026, 3, 1)
    assert store.list_days(spark, root) == [(2026, 3, 1), (2026, 3, 2)]
    store.replace_month(spark, new.limit(0), root, 2026, 3)
    assert store.read_silver(spark, root).collect() == []
