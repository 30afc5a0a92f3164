"""The serving form and reports on edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pagetide.operators import reports
from pagetide.operators.serving import normalize_serving


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("A", 1)], "page_title string, year int")
    with pytest.raises(ValueError, match="daily_views, date"):
        normalize_serving(df)
    df = spark.createDataFrame([("A", 2026, 3)], "page_title string, year int, month int")
    with pytest.raises(ValueError, match="date"):
        normalize_serving(df.withColumn("daily_views", F.lit(1)))


def test_views_and_titles_are_coerced(spark):
    # Made-up feed rows covering NULL, NaN and unreadable views and a NULL title.
    rows = [("A", "2026-03-01", None), ("B", "2026-03-01", "nan"), ("C", "2026-03-01", "x"),
            (None, "2026-03-01", "5"), ("D", "2026-02-30", "5"), ("E", "2026-03-01 10:00:00", "2.5")]
    df = spark.createDataFrame(rows, "page_title string, date string, daily_views string")
    out = {r.page_title: r for r in normalize_serving(df).collect()}
    assert set(out) == {"A", "B", "C", "E"}
    assert out["A"].daily_views == out["B"].daily_views == out["C"].daily_views == 0.0
    assert out["E"].daily_views == 2.5 and out["E"].date == dt.date(2026, 3, 1)


def test_existing_ranks_and_previous_views_are_kept_and_scores_recomputed(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2026, 3, 1), 100, 50, 9, 99.0, 7), ("A", dt.date(2026, 3, 2), 200, 100, 8, 1.0, 3)],
        "page_title string, date date, daily_views long, prev_day_views long, rank_trending int, "
        "trend_score double, rank_volume int")
    out = normalize_serving(df).orderBy("date").collect()
    assert [r.rank_trending for r in out] == [9, 8] and [r.rank_volume for r in out] == [7, 3]
    assert [r.prev_day_views for r in out] == [50, 100]
    assert out[1].trend_score == pytest.approx(100 * math.log(201))
    assert out[0].trend_score == pytest.approx(50 * math.log(101))


def test_unknown_columns_pass_through_and_parts_build_the_date(spark):
    df = spark.createDataFrame([(2026, 3, 5, "A", 10, "x")],
                               "year int, month int, day int, page_title string, daily_views long, extra string")
    row = normalize_serving(df).first()
    assert row.extra == "x" and row.date == dt.date(2026, 3, 5)


def test_equal_day_totals_make_the_earlier_day_peak(spark):
    df = spark.createDataFrame([("A", dt.date(2026, 3, 2), 5.0), ("B", dt.date(2026, 3, 1), 5.0)],
                               "page_title string, date date, daily_views double")
    rows = normalize_serving(df)
    assert reports.peak_day(rows).first().date == dt.date(2026, 3, 1)
    assert reports.kpi_summary(rows).first().peak_date == dt.date(2026, 3, 1)


def test_all_zero_views_give_zero_shares(spark):
    df = spark.createDataFrame([("A", dt.date(2026, 3, 1), 0.0), ("B", dt.date(2026, 3, 1), 0.0)],
                               "page_title string, date date, daily_views double")
    shares = [r.cumulative_share for r in reports.pareto(normalize_serving(df), 5).collect()]
    assert shares == [0.0, 0.0]


def test_empty_range_gives_one_kpi_row_and_empty_reports(spark):
    df = spark.createDataFrame([("A", dt.date(2026, 3, 1), 3.0)], "page_title string, date date, daily_views double")
    rows = reports.in_range(normalize_serving(df), "2027-01-01", "2027-01-31")
    kpi = reports.kpi_summary(rows).collect()
    assert len(kpi) == 1
    k = kpi[0]
    assert (k.total_views, k.unique_articles, k.peak_label, k.top_label) == (0.0, 0, "N/A", "N/A")
    assert k.total_label == "0" and k.unique_label == "0"
    assert reports.top_articles(rows).count() == 0 and reports.pareto(rows).count() == 0
    assert reports.peak_day(rows).count() == 0 and reports.top_trending(rows).count() == 0
    assert reports.total_views(rows).first().total_views == 0.0


def test_unknown_previous_views_do_not_lead_the_trending_list(spark):
    rows = [("A", "2026-03-01", 50.0, float("nan")), ("B", "2026-03-01", 900.0, 100.0), ("C", "2026-03-01", 10.0, None)]
    served = normalize_serving(spark.createDataFrame(rows, "page_title string, date string, daily_views double, prev_day_views double"))
    got = {r.page_title: r for r in served.collect()}
    assert got["A"].prev_day_views is None and got["A"].trend_score is None and got["B"].rank_trending == 1
    assert reports.top_trending(served, 5).first().page_title == "B"
