"""Restartable and incremental jobs equal a single uninterrupted run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagetide.operators.rollup import daily_totals
from pagetide.operators.trends import score_gold
from pagetide.plans import incremental
from pagetide.sources import tables


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


TOTALS = ["date", "page_title", "daily_views"]


def test_resume_after_stop_equals_one_run(spark, small_dir, tmp_path):
    lines = tables.dump_lines(spark, small_dir)
    expected = _rows(daily_totals(lines), TOTALS)
    root = str(tmp_path / "silver")
    with pytest.raises(incremental.StopRequested):
        incremental.build_days_resumable(spark, lines, root, stop_after=3)
    with pytest.raises(incremental.StopRequested):
        incremental.build_days_resumable(spark, lines, root, stop_after=5)
    done = [p for p in (tmp_path / "silver" / "_progress").iterdir() if not p.name.startswith(".")]
    assert len(done) == 8
    result = incremental.build_days_resumable(spark, lines, root)
    assert _rows(result, TOTALS) == expected
    # A further rerun changes nothing.
    assert _rows(incremental.build_days_resumable(spark, lines, root), TOTALS) == expected


@pytest.mark.parametrize("days_before_end", [1, 5, 20])
def test_late_files_update_equals_full_rebuild(spark, small_dir, tmp_path, days_before_end):
    lines = tables.dump_lines(spark, small_dir)
    t2 = lines.agg(F.max("landed_at")).first()[0]
    t1 = t2 - dt.timedelta(days=days_before_end)
    got = incremental.silver_late_files(spark, small_dir, t1=t1, t2=t2, silver_root=str(tmp_path / "s"))
    assert _rows(got, TOTALS) == _rows(daily_totals(lines), TOTALS)
    assert (tmp_path / "s" / "_high_water_mark").read_text().startswith(t2.isoformat()[:19])


def test_late_files_at_an_earlier_cutoff(spark, small_dir, tmp_path):
    lines = tables.dump_lines(spark, small_dir)
    t2 = lines.agg(F.max("landed_at")).first()[0] - dt.timedelta(days=3)
    got = incremental.silver_late_files(spark, small_dir, t1=t2 - dt.timedelta(days=4), t2=t2,
                                        silver_root=str(tmp_path / "s"))
    expected = daily_totals(lines.where(F.col("landed_at") <= F.lit(t2)))
    assert _rows(got, TOTALS) == _rows(expected, TOTALS)


GOLD = ["date", "page_title", "daily_views", "prev_day_views", "abs_change", "rank_volume", "rank_trending"]


def test_gold_by_day_with_stops_equals_gold_score(spark, small_dir, tmp_path):
    lines = tables.dump_lines(spark, small_dir)
    root = str(tmp_path / "g")
    incremental.build_days_resumable(spark, lines, root + "/silver")
    with pytest.raises(incremental.StopRequested):
        incremental.advance_gold_by_day(spark, root + "/silver", root, stop_after=4)
    got = incremental.advance_gold_by_day(spark, root + "/silver", root)
    expected = score_gold(daily_totals(lines))
    assert _rows(got, GOLD) == _rows(expected, GOLD)
    scores = {(r.date, r.page_title): r.trend_score for r in got.collect()}
    for r in expected.collect():
        a, b = scores[(r.date, r.page_title)], r.trend_score
        assert (a is None and b is None) or a == pytest.approx(b)


def _line(day, title, views, landed):
    return (f"bronze/year=2026/month=03/day={day:02d}/pageviews-202603{day:02d}-000000.gz", "en", title, str(views),
            "0", dt.datetime(2026, 3, landed, tzinfo=dt.timezone.utc))


LINE = "file_path string, domain_code string, page_title string, count_views string, response_size string, landed_at timestamp"


def test_lines_and_days_that_land_later_are_counted_on_the_next_run(spark, tmp_path):
    # Made-up lines: day 1 gets more lines and day 2 appears after days 1 and 3 were completed.
    first = [_line(1, "A", 5, 2), _line(3, "A", 9, 4)]
    root = str(tmp_path / "g")
    for rows in (first, first + [_line(1, "A", 7, 5), _line(2, "A", 20, 5)]):
        lines = spark.createDataFrame(rows, LINE)
        silver = incremental.build_days_resumable(spark, lines, root + "/silver")
        gold = incremental.advance_gold_by_day(spark, root + "/silver", root)
        assert _rows(silver, TOTALS) == _rows(daily_totals(lines), TOTALS)
        assert _rows(gold, GOLD) == _rows(score_gold(daily_totals(lines)), GOLD)
    assert [(r.daily_views, r.prev_day_views) for r in gold.orderBy("date").collect()] == [(12, None), (20, 12), (9, 20)]


def test_late_update_reads_only_the_files_of_touched_days(spark, tmp_path):
    # Made-up lines: only day 2 gets a later landing.
    lines = spark.createDataFrame([_line(1, "A", 5, 2), _line(2, "A", 9, 3), _line(2, "A", 1, 8)], LINE)
    for day in (4, 9):
        incremental.update_late_days(spark, lines, str(tmp_path / "s"), dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc))
        files = {p.parent.name: p.name for p in (tmp_path / "s" / "year=2026").rglob("*.parquet")}
        before = files if day == 4 else before
    assert files["day=01"] == before["day=01"] and files["day=02"] != before["day=02"]


def test_late_files_of_an_empty_table(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/dump_lines.parquet").limit(0).write.parquet(f"{tmp_path}/dump_lines.parquet")
    assert incremental.silver_late_files(spark, str(tmp_path), silver_root=f"{tmp_path}/silver").collect() == []


@pytest.mark.parametrize("lines_per_job, jobs", [(3, 2), (1, 3), (100, 1)])
def test_small_days_share_a_job_and_are_completed_one_by_one(spark, tmp_path, monkeypatch, lines_per_job, jobs):
    # Made-up lines: two on day 1 and one each on days 2 and 3.
    monkeypatch.setattr(incremental, "LINES_PER_JOB", lines_per_job)
    lines = spark.createDataFrame([_line(1, "A", 5, 2), _line(1, "A", 1, 2), _line(2, "B", 9, 3), _line(3, "A", 4, 4)],
                                  LINE)
    silver = incremental.build_days_resumable(spark, lines, str(tmp_path / "s"))
    assert _rows(silver, TOTALS) == _rows(daily_totals(lines), TOTALS)
    assert len(list((tmp_path / "s" / "_staging").iterdir())) == jobs
    assert len([p for p in (tmp_path / "s" / "_progress").iterdir() if not p.name.startswith(".")]) == 3


def test_carried_state_holds_every_title_and_the_days_previous_views(spark):
    # Made-up totals: A has a row today, B only earlier, C for the first time.
    today = spark.createDataFrame([(dt.date(2026, 3, 2), "A", 7), (dt.date(2026, 3, 2), "C", None)],
                                  "date date, page_title string, daily_views long")
    state = incremental._carry_state(today, spark.createDataFrame([("A", 5), ("B", 6)],
                                                                  "page_title string, last_views long"))
    assert _rows(state.na.fill(-1), ["page_title", "last_views", "prev_day_views"]) == [("A", 7, 5), ("B", 6, -1), ("C", -1, -1)]
