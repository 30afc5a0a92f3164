"""The golden bronze set end to end: gzip dumps to silver, both gold variants and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagetide.operators import reports
from pagetide.operators.rollup import daily_totals, stage_counts
from pagetide.operators.serving import normalize_serving
from pagetide.operators.trends import growth_gold, score_gold
from pagetide.plans.silver import read_silver_month, write_silver_month
from pagetide.sources.bronze import read_bronze

from .bronze_fixture import GOLDEN_FILES, GOLDEN_GOLD, write_bronze


@pytest.fixture
def golden_lines(spark, tmp_path):
    return read_bronze(spark, write_bronze(str(tmp_path), GOLDEN_FILES), year=2026, month=3)


@pytest.fixture
def golden_daily(golden_lines):
    return daily_totals(golden_lines)


def test_bronze_reader_keeps_landed_line_shape(golden_lines):
    row = golden_lines.where(F.col("page_title") == "Gap").orderBy("file_path").first()
    assert row.file_path == "bronze/year=2026/month=03/day=01/pageviews-20260301-000000.gz"
    assert row.count_views == "800"
    assert golden_lines.count() == 23


def test_stage_counts(golden_lines):
    row = stage_counts(golden_lines).first()
    assert (row.raw_lines, row.kept_lines, row.silver_rows) == (23, 16, 14)


def test_growth_and_score_gold_match_golden_table(golden_daily):
    growth = {(str(r.date), r.page_title): r for r in growth_gold(golden_daily, top_k=None).collect()}
    score = {(str(r.date), r.page_title): r for r in score_gold(golden_daily).collect()}
    assert len(growth) == len(score) == len(GOLDEN_GOLD)
    for date, title, views, prev, change, pct, trend, rv, rg, rs in GOLDEN_GOLD:
        g, s = growth[(date, title)], score[(date, title)]
        assert (g.daily_views, g.prev_day_views, g.rank_volume, g.rank_trending) == (views, prev, rv, rg)
        assert g.view_delta_pct == pytest.approx(pct)
        assert (s.abs_change, s.rank_volume, s.rank_trending) == (change, rv, rs)
        if trend is None:
            assert s.trend_score is None
        else:
            assert round(s.trend_score, 4) + 0.0 == pytest.approx(trend, abs=1e-4)


def test_growth_cut_keeps_either_top_k(golden_daily):
    kept = {(str(r.date), r.page_title) for r in growth_gold(golden_daily, top_k=1).collect()}
    assert kept == {("2026-03-01", "Alpha"), ("2026-03-01", "Gamma"), ("2026-03-02", "Alpha"),
                    ("2026-03-02", "Beta"), ("2026-03-03", "Beta"), ("2026-03-03", "Gap")}


def test_reports_over_golden_rows(golden_daily):
    rows = normalize_serving(golden_daily)
    traffic = [(str(r.date), r.total_views) for r in reports.daily_traffic(rows).collect()]
    assert traffic == [("2026-03-01", 3319), ("2026-03-02", 7750), ("2026-03-03", 8500)]
    kpi = reports.kpi_summary(rows).first()
    assert (kpi.total_views, kpi.unique_articles) == (19569, 7)
    assert (str(kpi.peak_date), kpi.peak_views, kpi.top_article, kpi.top_views) == ("2026-03-03", 8500, "Beta", 10499)
    assert kpi.peak_label == "2026-03-03 (8.5K)" and kpi.top_label == "Beta (10.5K)"
    pareto = [(r.page_title, r.daily_views, r.cumulative_views, round(r.cumulative_share, 6))
              for r in reports.pareto(rows, 3).orderBy("position").collect()]
    assert pareto == [("Beta", 10499, 10499, 0.536512), ("Gamma", 3750, 14249, 0.728141),
                      ("Gap", 2800, 17049, 0.871225)]


def test_normalized_trending_rank_prefers_views_on_score_ties(golden_daily):
    rows = normalize_serving(golden_daily).where(F.col("date") == dt.date(2026, 3, 3))
    ranks = {r.page_title: r.rank_trending for r in rows.collect()}
    assert ranks["Beta"] == 3 and ranks["Alpha"] == 4


def test_trending_is_empty_when_latest_day_has_no_score(golden_daily):
    rows = reports.in_range(normalize_serving(golden_daily), "2026-03-01", "2026-03-01")
    assert reports.top_trending(rows).count() == 0


def test_silver_month_rewrite_removes_missing_days_and_keeps_other_months(spark, tmp_path, golden_lines):
    root = str(tmp_path / "silver")
    write_silver_month(spark, golden_lines, root, 2026, 3)
    feb = spark.createDataFrame([(dt.date(2026, 2, 28), "Old", 7)], "date date, page_title string, daily_views long")
    from pagetide.sources import store
    store.replace_month(spark, feb, root, 2026, 2)
    without_day3 = golden_lines.where(~F.col("file_path").contains("day=03"))
    write_silver_month(spark, without_day3, root, 2026, 3)
    march_days = {r.date.day for r in read_silver_month(spark, root, 2026, 3).collect()}
    assert march_days == {1, 2}
    assert read_silver_month(spark, root, 2026, 2).count() == 1
    current = tmp_path / "silver" / "_months" / "year=2026" / "month=03" / "version=000001"
    assert sorted(p.name for p in current.iterdir()) == ["day=01", "day=02"]


def test_bronze_reader_keeps_quotes_and_short_lines(spark, tmp_path):
    # Made-up dump lines with quotes, a short line, junk and a count beyond 32 bits.
    files = {"day=05/pageviews-20260305-000000.gz": ['en "Q" 2 0', 'en "Open 4 0', "en Short", "en B nope 0",
                                                     "en Big 3000000000 0", "en  7 0"]}
    lines = read_bronze(spark, write_bronze(str(tmp_path), files), year=2026, month=3, day=5)
    totals = {r.page_title: r.daily_views for r in daily_totals(lines).collect()}
    assert totals['"Q"'] == 2 and totals['"Open'] == 4
    assert totals["Short"] is None and totals["B"] is None
    assert totals["Big"] == 3_000_000_000
    assert "" not in totals and None not in totals


def test_bronze_stream_reads_landed_gzip_files(spark, tmp_path):
    from pagetide.streaming import jobs
    from pagetide.streaming.sources import bronze_stream
    bronze = write_bronze(str(tmp_path), GOLDEN_FILES)
    out = str(tmp_path / "out")
    jobs.start_daily_totals(spark, bronze_stream(spark, bronze, files_per_trigger=2), out).awaitTermination()
    got = sorted((str(r.date), r.page_title, r.daily_views) for r in jobs.read_daily_totals(spark, out).collect())
    want = sorted((date, title, views) for date, title, views, *_ in GOLDEN_GOLD)
    assert got == want


def test_silver_month_writes_one_file_per_day_and_gold_one_file(spark, tmp_path, small_dir):
    from pagetide.plans import gold, silver
    root = str(tmp_path / "silver")
    silver.silver_month(spark, small_dir, 2026, 3, silver_root=root)
    month = tmp_path / "silver" / "year=2026" / "month=03"
    days = sorted(p for p in month.iterdir() if p.name.startswith("day="))
    assert days and all(len([f for f in d.iterdir() if f.name.endswith(".parquet")]) == 1 for d in days)
    assert all(len(d.name) == len("day=01") for d in days)
    first = gold.gold_growth(spark, small_dir, gold_path=str(tmp_path / "gold")).count()
    assert len([f for f in (tmp_path / "gold").iterdir() if f.name.endswith(".parquet")]) == 1
    # A rerun replaces the earlier output instead of adding to it.
    again = gold.gold_growth(spark, small_dir, gold_path=str(tmp_path / "gold"))
    assert again.count() == first
    assert len([f for f in (tmp_path / "gold").iterdir() if f.name.endswith(".parquet")]) == 1


def test_day_folder_without_date_directories(spark, tmp_path):
    import gzip as gz
    from pagetide.operators.rollup import day_totals_for
    from pagetide.sources.bronze import read_bronze_files
    folder = tmp_path / "local_bronze" / "day02"
    folder.mkdir(parents=True)
    with gz.open(folder / "pageviews-20260302-000000.gz", "wt") as fh:
        fh.write("\n".join(GOLDEN_FILES["day=02/pageviews-20260302-000000.gz"]) + "\n")
    rows = day_totals_for(read_bronze_files(spark, str(folder / "*.gz")), 2026, 3, 2).collect()
    assert sorted((r.page_title, r.daily_views) for r in rows) == [("Alpha", 1000), ("Beta", 5000),
                                                                    ("Gamma", 750), ("New", 1000)]
    assert {(r.year, r.month, r.day, str(r.date)) for r in rows} == {(2026, 3, 2, "2026-03-02")}


def test_silver_day_records_stage_counts_while_writing(spark, tmp_path, small_dir):
    from pagetide.operators.selection import day_lines
    from pagetide.plans import silver
    from pagetide.sources import tables
    root = str(tmp_path / "silver")
    rows = silver.silver_day(spark, small_dir, 2026, 3, 2, silver_root=root)
    lines = day_lines(tables.dump_lines(spark, small_dir), 2026, 3, 2)
    want = stage_counts(lines).first()
    text = (tmp_path / "silver" / "_counts" / "2026-03-02.txt").read_text()
    counts = dict(line.split("=") for line in text.splitlines())
    assert (int(counts["raw_lines"]), int(counts["kept_lines"]), int(counts["silver_rows"])) == \
        (want.raw_lines, want.kept_lines, want.silver_rows)
    assert rows.count() == want.silver_rows


def test_range_report_writes_every_report(spark, tmp_path, small_dir):
    import json

    from pagetide.plans import dashboard
    out = str(tmp_path / "reports")
    rows = dashboard.range_report(spark, small_dir, n=5, out_dir=out).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(json.loads(r.row))
    assert set(by_report) == {"kpi_summary", "daily_traffic", "top_articles", "top_trending", "pareto",
                              "detail_rows"}
    assert len(by_report["kpi_summary"]) == 1 and len(by_report["top_articles"]) == 5
    kpi = by_report["kpi_summary"][0]
    assert kpi["total_views"] == pytest.approx(sum(d["total_views"] for d in by_report["daily_traffic"]))
    assert len(by_report["detail_rows"]) == dashboard.normalize_feed(spark, small_dir).count()
    top = sorted(by_report["top_articles"], key=lambda d: (-d["daily_views"], d["page_title"]))
    assert [p["page_title"] for p in sorted(by_report["pareto"], key=lambda d: d["position"])] == \
        [t["page_title"] for t in top]
