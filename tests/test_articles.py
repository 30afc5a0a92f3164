"""Article reports and repairs on small inputs with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetide.functions.titles import article_name
from pagetide.plans import articles, refresh

LINE = "file_path string, domain_code string, page_title string, count_views string, response_size string, landed_at timestamp"


def _folder(spark, path, rows, stored=()):
    """A data folder with made-up lines (day, hour, project, title, views, landing day) and stored rows."""
    lines = [(f"bronze/year=2026/month=03/day={d:02d}/pageviews-202603{d:02d}-{h:02d}0000.gz", project, title, str(views),
              "0", dt.datetime(2026, 3, landed, tzinfo=dt.timezone.utc)) for d, h, project, title, views, landed in rows]
    spark.createDataFrame(lines, LINE).write.parquet(f"{path}/dump_lines.parquet")
    spark.createDataFrame(list(stored), "year int, month int, day int, page_title string, daily_views long").write.parquet(
        f"{path}/silver_days.parquet")
    return str(path)


@pytest.mark.parametrize("title,name", [
    ("caf%C3%A9", "Café"), ("café", "Café"), ("__New  york_ ", "New_york"), ("100%", "100%"), ("A%2520B", "A%20B"),
    ("a%FF", "A%FF"), ("ßeta", "ßeta"), ("%20", ""), ("a%20_b", "A_b"), ("", ""), ("C+%2b", "C++")])
def test_article_name(title, name):
    assert article_name(title) == name


def test_spellings_count_as_one_article(spark, tmp_path):
    data = _folder(spark, tmp_path, [(1, 0, "en", "New_York", 5, 2), (1, 1, "en.m", "new York", 7, 2),
                                     (1, 1, "en", "New%20York", "x", 2), (1, 1, "de", "New_York", 9, 2),
                                     (1, 1, "en", "special:Search", 9, 2), (2, 1, "en", "_", 9, 2), (2, 1, "en", "B", "x", 2)])
    rows = sorted(map(tuple, articles.canonical_daily_views(spark, data).collect()))
    assert rows == [(dt.date(2026, 3, 1), "New_York", 12, 3), (dt.date(2026, 3, 2), "B", None, 1)]


def test_one_site_in_one_hour_is_automated(spark, tmp_path):
    data = _folder(spark, tmp_path, [(1, 3, "en", "Bot", 900, 2), (1, 4, "en", "Bot", 10, 2), (1, 3, "en", "News", 600, 2),
                                     (1, 3, "en.m", "News", 400, 2), (1, 3, "en", "Small", 9, 2)]
                   + [(1, h, "en.m", "Crawl", 50, 2) for h in range(24)])
    assert {r.page_title: r.automated for r in articles.automated_traffic(spark, data).collect()} == {
        "Bot": True, "News": False, "Crawl": True}


def test_events_end_on_days_without_rows(spark, tmp_path):
    views = {1: 10, 2: 10, 3: 10, 4: 10, 5: 10, 6: 10, 7: 600, 8: 700, 10: 700}
    data = _folder(spark, tmp_path, [(d, 0, "en", "A", v, 12) for d, v in views.items()])
    rows = sorted(map(tuple, articles.traffic_events(spark, data).collect()))
    day = lambda d: dt.date(2026, 3, d)
    assert rows == [("A", day(7), day(8), 2, day(8), 700, 10.0, 1280.0), ("A", day(10), day(10), 1, day(10), 700, 10.0, 690.0)]


def test_repair_rebuilds_only_damaged_days_once(spark, tmp_path):
    stored = [(2026, 3, 1, "A", 5), (2026, 3, 1, "A", 6), (2026, 3, 2, "A", 7), (2026, 2, 1, "B", 1), (2026, 2, 1, "B", 1)]
    data = _folder(spark, tmp_path / "data", [(1, 0, "en", "A", 11, 2), (2, 0, "en", "A", 99, 3), (3, 0, "en", "A", 1, 4)], stored)
    root = str(tmp_path / "silver")
    want = [(2026, 2, 1, "B", 1), (2026, 2, 1, "B", 1), (2026, 3, 1, "A", 11), (2026, 3, 2, "A", 7)]
    for _ in range(2):
        assert sorted(map(tuple, refresh.silver_repair(spark, data, silver_root=root).collect())) == want
    assert (tmp_path / "silver" / "_repairs").read_text() == "2026-02-01 kept"


def test_reports_run_on_any_stored_table(spark, tmp_path):
    rows = [("A", "2026-03-01", 3), ("A", "2026-03-02", 9), ("B", "2026-03-02", None)]
    spark.createDataFrame(rows, "page_title string, date string, daily_views long").write.parquet(str(tmp_path / "t"))
    found = {(r.report, r.position): r.value for r in refresh.report_stored(spark, str(tmp_path / "t")).collect()}
    assert found["total", 1] == 12 and found["articles", 1] == 2 and found["traffic", 2] == 9 and found["pareto", 1] == 1.0
    assert ("trending", 1) in found and ("trending", 2) not in found
