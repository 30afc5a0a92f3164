"""Audits of landed lines against results worked out by hand.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetide.operators import audit
from pagetide.plans import audit as jobs

LINES = "file_path string, domain_code string, page_title string, count_views string, response_size string, landed_at timestamp"
SILVER = "year int, month int, day int, page_title string, daily_views long"


def path(day: int, hour: int) -> str:
    return f"bronze/year=2026/month=03/day={day:02d}/pageviews-202603{day:02d}-{hour:02d}0000.gz"


def at(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


@pytest.fixture
def lines(spark):
    def build(*rows):
        """Rows of (path, project, title, count, landed at)."""
        return spark.createDataFrame([(p, d, t, c, "0", l) for p, d, t, c, l in rows], LINES)
    return build


def found(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_bad_lines_give_the_first_reason_and_repeat(lines):
    counts = {"1.5": "bad_count", "1e3": "bad_count", "0x1F": "bad_count", "": "bad_count", str(2**63): "bad_count", "+-1": "bad_count",
              None: "no_count", " +007\t": None, str(-2**63): None}
    rows = [(path(1, 0), "de", f"t{i}", c, at(1, 2)) for i, c in enumerate(counts)]
    rows += [(path(1, 0), "en", None, None, at(1, 2)), (path(1, 0), "en", "", "x", at(1, 2)), (path(1, 0), "en", "", "x", at(1, 2))]
    want = [(f"t{i}", c, r) for i, (c, r) in enumerate(counts.items()) if r]
    want += [(None, None, "no_title"), ("", "x", "no_title"), ("", "x", "no_title")]
    assert found(audit.bad_lines(lines(*rows)), "page_title", "count_views", "reason") == sorted(want, key=repr)


def test_filter_breakdown_gives_each_line_its_first_reason(lines):
    rows = [(path(1, 0), d, t, c, at(1, 2)) for d, t, c in [
        ("EN", "A", "1"), (None, None, "2"), ("en.m.m", "Talk:A", "x"), ("en", None, "x"), ("en.m", "", None), ("en", "Talk:A", "5"),
        ("en", "-", "6"), ("en", "Main_Page_2", "7"), ("en", "talk:A", "8"), ("en.m", "A", "9"), ("en", "A", "9")]]
    rows.append((path(2, 0), "en", "A", "1", at(2, 2)))
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert found(audit.filter_breakdown(lines(*rows)), "date", "reason", "lines", "views") == sorted([
        (first, "other_domain", 3, 3), (first, "no_title", 2, None), (first, "excluded_prefix", 3, 18), (first, "kept", 3, 26),
        (second, "kept", 1, 1)], key=repr)


def test_repeated_lines_and_line_counts(lines):
    rows = [(path(1, 0), "en", "A", "3", at(1, 2)), (path(1, 0), "en", "A", "x", at(1, 2)), (path(1, 0), "en", "A", "4", at(1, 5)),
            (path(1, 0), "en", "a", "1", at(1, 2)), (path(1, 0), "en.m", "A", "1", at(1, 2)), (path(1, 1), "en", "A", "1", at(1, 2)),
            (path(1, 0), "de", None, None, at(1, 2)), (path(1, 0), "de", None, "x", at(1, 2)),
            (path(1, 2), "en", "Big", str(2**63 - 1), at(1, 5)), (path(1, 2), "en", "Big", "1", at(1, 5))]
    assert found(audit.repeated_lines(lines(*rows)), "file_path", "domain_code", "page_title", "lines", "landings", "views") == sorted([
        (path(1, 0), "en", "A", 3, 2, 7), (path(1, 0), "de", None, 2, 1, None), (path(1, 2), "en", "Big", 2, 1, None)], key=repr)
    counts = audit.file_line_counts(lines(*rows)).where("file_path like '%-000000.gz'")
    assert found(counts, "lines", "kept_lines", "projects") == [(1, 1, 1), (6, 4, 3)]


def test_late_files_are_later_than_a_day_or_repeated(lines):
    rows = [(path(1, 0), "en", "A", "1", at(2, 1, 0, 59)), (path(1, 1), "en", "A", "1", at(2, 2, 1)), (path(1, 1), "en", "B", "1", at(2, 2, 1)),
            (path(1, 2), "en", "A", "1", at(1, 3, 5)), (path(1, 2), "en", "A", "1", at(1, 2, 59, 30))]
    assert found(audit.late_files(lines(*rows)), "file_path", "delay_minutes", "landing_no") == [(path(1, 1), 1441, 1), (path(1, 2), 5, 2)]
    assert (path(1, 2), -1, 1) in found(audit.late_files(lines(*rows), lateness_hours=-1), "file_path", "delay_minutes", "landing_no")


def test_missing_hours_lie_between_the_first_and_last_file(lines):
    rows = [(path(d, h), "en", "A", "1", at(3, 0)) for d, h in [(1, 22), (2, 1), (2, 1)]] + [("bronze/notes.txt", "en", "A", "1", at(3, 0))]
    assert found(audit.missing_hours(lines(*rows)), "expected_path") == [(path(1, 23),), (path(2, 0),)]
    assert audit.missing_hours(lines(*rows).limit(0)).collect() == []


def test_monthly_summary_counts_titles_and_days_once(spark):
    day = dt.date
    rows = [(day(2026, 3, 1), "A", 5), (day(2026, 3, 31), "A", 6), (day(2026, 3, 31), "a", None), (day(2026, 4, 1), "A", None),
            (day(2025, 3, 1), "A", 2**63 - 1), (day(2025, 3, 2), "A", 1)]
    got = audit.monthly_summary(spark.createDataFrame(rows, "date date, page_title string, daily_views long"))
    assert found(got, "year", "month", "total_views", "articles", "days") == [(2025, 3, None, 1, 2), (2026, 3, 11, 2, 2), (2026, 4, 0, 1, 1)]


def test_drift_lists_every_row_that_one_side_lacks(spark, lines, tmp_path):
    landed = [("Same", "3"), ("Changed", "4"), ("Both unknown", "x"), ("Unknown, not stored", "x"), ("Not stored", "1")]
    lines(*[(path(1, 0), "en", t, c, at(1, 2)) for t, c in landed], (path(9, 0), "en", "Other day", "1", at(9, 2))).write.parquet(f"{tmp_path}/dump_lines.parquet")
    stored = [("Same", 1), ("Same", 2), ("Changed", 5), ("Both unknown", None), ("Unknown, not landed", None)]
    spark.createDataFrame([(2026, 3, 1, *r) for r in stored] + [(2026, 3, 2, "Other day", 1)], SILVER).write.parquet(f"{tmp_path}/silver_days.parquet")
    assert found(jobs.silver_drift_check(spark, str(tmp_path)), "page_title", "stored_views", "recomputed_views", "status") == sorted([
        ("Changed", 5, 4, "changed"), ("Unknown, not stored", None, None, "missing_stored"), ("Not stored", None, 1, "missing_stored"),
        ("Unknown, not landed", None, None, "missing_recomputed")], key=repr)
