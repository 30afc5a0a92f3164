"""Approximate summaries against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagetide.operators import sketches
from pagetide.operators.rollup import daily_totals
from pagetide.operators.selection import english_articles
from pagetide.sources import tables


def test_heavy_hitters_are_exact_and_complete(spark):
    rng = random.Random(7)
    # Made-up weights: a few heavy titles, a long tail and some negative junk counts.
    rows = [(f"t{rng.randint(0, 5000)}", rng.randint(1, 50)) for _ in range(40_000)]
    rows += [("hot", 1000)] * 300 + [("warm", 700)] * 100 + [("junk", -5)] * 10
    df = spark.createDataFrame(rows, "page_title string, weight long").repartition(8)
    total = sum(w for _, w in rows)
    exact = {}
    for t, w in rows:
        exact[t] = exact.get(t, 0) + w
    share = 0.001
    want = {t: v for t, v in exact.items() if v >= share * total}
    got = {r.page_title: r.views for r in sketches.heavy_hitters(df, share, buckets=2000).collect()}
    assert got == want


def test_heavy_hitters_with_negative_and_missing_counts(spark):
    # Made-up weights: the negative counts pull the total far below the positive views.
    rows = [("a", 60), ("b", 50), ("c", 4), ("d", -90), ("e", None), (None, 3)]
    df = spark.createDataFrame(rows, "page_title string, weight long")
    got = {tuple(r) for r in sketches.heavy_hitters(df, 0.14, buckets=3).collect()}
    assert got == {("a", 60), ("b", 50), ("c", 4)}  # 14% of 27
    assert sketches.heavy_hitters(df.where("weight < 0"), 0.1).collect() == []
    assert sketches.heavy_hitters(df.limit(0), 0.1).collect() == []


def test_approx_distinct_within_five_percent(spark, small_dir):
    kept = english_articles(tables.dump_lines(spark, small_dir))
    exact = {r.date: r.n for r in kept.groupBy("date").agg(F.count_distinct("page_title").alias("n")).collect()}
    approx = {r.date: r.approx_articles for r in sketches.approx_distinct_per_day(kept).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quantiles_are_values_with_close_ranks(spark, small_dir):
    daily = daily_totals(tables.dump_lines(spark, small_dir))
    values = {}
    for r in daily.where(F.col("daily_views").isNotNull()).collect():
        values.setdefault(r.date, []).append(r.daily_views)
    for r in sketches.daily_quantiles(daily).collect():
        vals = sorted(values[r.date])
        n = len(vals)
        assert r.titles == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
