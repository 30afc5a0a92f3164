"""Lines under other roots, without a date, with sums beyond 64 bits, or none at all."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from pagetide.plans import incremental, silver
from pagetide.sources import store

LINES = "file_path string, domain_code string, page_title string, count_views string, response_size string, landed_at timestamp"


def line(path: str, title: str, views: str) -> tuple:
    return (path, "en", title, views, "0", dt.datetime(2026, 3, 2))


def test_month_counts_paths_under_any_root(spark):
    rows = [line("bronze/year=2026/month=03/day=01/a.gz", "A", "5"), line("archive/year=2026/month=3/day=1/b.gz", "A", "7"),
            line("bronze/year=2026/month=04/day=03/c.gz", "A", "9"), line("bronze/year=2025/month=03/day=26/c.gz", "A", "9")]
    got = silver.month_totals(spark.createDataFrame(rows, LINES), 2026, 3).collect()
    assert [(r.page_title, r.daily_views) for r in got] == [("A", 12)]


def test_sums_beyond_64_bits_are_null(spark):
    path = "bronze/year=2026/month=03/day=01/a.gz"
    rows = [line(path, "A", str(2**63 - 1)), line(path, "A", "1"), line(path, "B", "1")]
    got = silver.month_totals(spark.createDataFrame(rows, LINES), 2026, 3).collect()
    assert {r.page_title: r.daily_views for r in got} == {"A": None, "B": 1}


def test_undated_lines_and_empty_tables_leave_other_days(spark, tmp_path):
    rows = [line("elsewhere/a.gz", "A", "5"), line("bronze/year=2026/month=03/day=01/a.gz", "A", "7")]
    for name, wanted in (("some", [7]), ("none", [])):
        lines = spark.createDataFrame(rows if wanted else [], LINES)
        got = incremental.build_days_resumable(spark, lines, f"{tmp_path}/{name}")
        assert [r.daily_views for r in got.collect()] == wanted
    assert store.read_silver(spark, f"{tmp_path}/nothing").collect() == []
