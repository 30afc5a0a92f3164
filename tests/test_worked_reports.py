"""Series, feed and landing reports against results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetide.operators import series
from pagetide.plans import dashboard

DAILY = "date date, page_title string, daily_views long"
FEED = "feed string, page_title string, date string, daily_views double, note string"
LINES = "file_path string, domain_code string, page_title string, count_views string, response_size string, landed_at timestamp"
FIRST = dt.date(2026, 1, 1)


def days(title: str, values: dict[int, int | None]) -> list[tuple]:
    return [(FIRST + dt.timedelta(n), title, v) for n, v in values.items()]


def test_forecast_follows_the_line_through_observed_days(spark):
    rows = days("Line", {0: 10, 1: 12, 2: 14, 4: 18, 5: None, 6: 22, 8: 26, 9: 28}) + days("Short", dict.fromkeys(range(6), 1) | {6: None})
    [got] = series.linear_forecast(spark.createDataFrame(rows, DAILY)).collect()
    assert (got.page_title, got.n_days, got.last_date) == ("Line", 7, dt.date(2026, 1, 10))
    assert (got.slope, got.forecast) == (pytest.approx(2), pytest.approx(30))


def test_spikes_look_at_the_seven_rows_before(spark):
    # The seven rows before the last have mean 4 and deviation 2 (squares 4 * 6 = 24 over 6 is 4).
    before = {0: 900, 2: 2, 3: 2, 4: 2, 6: 4, 7: 6, 8: 6, 9: 6}
    rows = days("At the limit", before | {10: None, 20: 10}) + days("Below", before | {20: 9})
    rows += days("Flat", dict.fromkeys(range(7), 5) | {7: 500}) + days("Six before", {0: 1, 1: 2, 2: 1, 3: 2, 4: 1, 5: 2, 6: 500})
    [got] = series.spikes(spark.createDataFrame(rows, DAILY)).collect()
    assert (got.page_title, got.daily_views, got.mean7, got.std7, got.z) == ("At the limit", 10, 4, pytest.approx(2), pytest.approx(3))


@pytest.fixture
def feed(spark, tmp_path):
    rows = [("a", "X", "2026-03-01", 10.0, None), ("a", "X", "2026-03-02T05:00:00", 3.0, None), ("b", "X", "2026-03-02", 20.0, None),
            ("a", "Y", "2026-03-01", 10.0, None), ("b", "Y", "2026-03-02", 20.0, None), ("b", "x", "2026-03-02", None, None),
            ("b", None, "2026-02-30", float("nan"), None), ("b", None, "2026-03-01", -1.5, None), ("b", "Z", "01.03.2026", float("inf"), None)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{tmp_path}/report_feed.parquet")
    return str(tmp_path)


def test_feed_quality_counts_what_is_dropped_or_changed(spark, feed):
    got = {r.feed: tuple(r)[1:] for r in dashboard.feed_quality(spark, feed).collect()}
    # rows, null_title, bad_date, dropped, zero_filled, fractional, negative
    assert got == {"a": (3, 0, 0, 0, 0, 0, 0), "b": (6, 2, 2, 3, 2, 1, 1)}


def test_feed_duplicate_keys(spark, feed):
    assert [tuple(r) for r in dashboard.feed_duplicate_keys(spark, feed).collect()] == [("X", dt.date(2026, 3, 2), 2, 3.0, 20.0)]


def test_title_history_has_views_from_before_the_range(spark, feed):
    got = dashboard.title_history(spark, feed, title="X", start="2026-03-02").select(
        "feed", "daily_views", "prev_day_views", "abs_change", "rank_volume", "rank_trending").collect()
    # On 2 March: X 20 and Y 20, then X 3 and x 0.  Growth: X by 17, Y by 10, X by -7, x without a score.
    assert sorted(map(tuple, got)) == [("a", 3.0, 10.0, -7.0, 3, 3), ("b", 20.0, 3.0, 17.0, 1, 1)]


def test_daily_top_trending_skips_rows_without_a_score(spark, feed):
    got = dashboard.daily_top_trending(spark, feed, n=2).select("date", "position", "page_title", "daily_views").collect()
    assert sorted(map(tuple, got)) == [(dt.date(2026, 3, 2), 1, "X", 20.0), (dt.date(2026, 3, 2), 2, "Y", 20.0)]
