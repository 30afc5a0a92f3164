"""Column expressions: view parsing, dates, labels and URL resolution."""

from __future__ import annotations

import urllib.parse

from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from pagetide.functions.dates import parse_iso_date
from pagetide.functions.labels import compact_number, whole_number_label
from pagetide.functions.parsing import date_from_parts, file_hour, parse_views


def test_parse_views(spark):
    cases = [(" 5", 5), ("+4", 4), ("007", 7), ("-3", -3), ("3000000000", 3000000000),
             ("9999999999999", 9999999999999), ("1.5", None), ("1e3", None), ("0x1F", None), ("", None),
             ("nope", None), ("NaN", None), ("12a", None), ("-", None), (None, None),
             ("99999999999999999999", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_views(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_impossible_date_parts_are_null(spark):
    df = spark.createDataFrame([(2026, 2, 30), (2026, None, 5), (2026, 3, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert [str(g) if g else None for g in got] == [None, None, "2026-03-01"]


def test_iso_date_forms(spark):
    cases = [("2026-03-05", "2026-03-05"), ("2026-03-05 13:45:00", "2026-03-05"), ("2026-03-05T00:00:00", "2026-03-05"),
             ("2026-02-30", None), ("", None), ("n/a", None), ("31/03/2026", None), ("2026-13-01", None),
             ("0000-00-00", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert [str(g) if g else None for g in got] == [e for _, e in cases]


def test_file_hour_is_utc(spark):
    df = spark.createDataFrame([("bronze/year=2026/month=03/day=09/pageviews-20260309-230000.gz",)], "p string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(F.unix_seconds(file_hour(F.col("p")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1773097200


def test_compact_labels(spark):
    cases = [(None, "N/A"), (2.5, "2"), (999.5, "1,000"), (1150.0, "1.1K"), (1250.0, "1.2K"), (-1250.0, "-1.2K"),
             (999999.0, "1000.0K"), (2.5e9, "2500.0M"), (12345.0, "12.3K"), (0.0, "0")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v double")
    got = [r[0] for r in df.select(compact_number(F.col("v"))).collect()]
    assert got == [e for _, e in cases]


def _python_compact(x):
    if x is None:
        return "N/A"
    if abs(x) >= 1_000_000:
        return f"{x / 1_000_000:.1f}M"
    if abs(x) >= 1_000:
        return f"{x / 1_000:.1f}K"
    return f"{x:,.0f}"


def test_compact_labels_match_python_formatting(spark):
    values = [float(v) for v in range(0, 3_000_000, 997)] + [v + 0.5 for v in range(0, 5000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(compact_number(F.col("v"))).collect()]
    assert got == [_python_compact(v) for v in values]


def test_score_labels_round_half_even_without_negative_zero(spark):
    cases = [(2.5, "2"), (3.5, "4"), (-0.4, "0"), (-2.5, "-2"), (38336.7867, "38337"), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v double")
    assert [r[0] for r in df.select(whole_number_label(F.col("v"))).collect()] == [e for _, e in cases]


BASE = "https://dumps.example.org/other/pageviews/2026/2026-03/"


_segment = st.sampled_from(["a", "b", ".", "..", "pageviews-20260301-000000.gz", "x_y"])


@hsettings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=-5e9, max_value=5e9, allow_nan=False),
                          st.integers(min_value=-3_000_000, max_value=3_000_000).map(lambda i: i / 2)),
                min_size=1, max_size=40))
def test_compact_labels_match_python_on_random_values(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(compact_number(F.col("v"))).collect()]
    assert got == [_python_compact(float(v)) for v in values]
