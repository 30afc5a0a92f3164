"""Invariants of the pipeline on the smallest tables and on the odd copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pagetide.operators.rollup import daily_totals
from pagetide.operators.selection import english_articles
from pagetide.operators.serving import normalize_serving
from pagetide.operators.trends import growth_gold
from pagetide.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def lines(request, spark, data_root):
    return tables.dump_lines(spark, os.path.join(data_root, request.param))


def test_silver_keeps_the_sum_of_accepted_views(lines):
    accepted = english_articles(lines).agg(F.sum("views")).first()[0]
    assert daily_totals(lines).agg(F.sum("daily_views")).first()[0] == accepted


def test_ranks_number_each_day_from_one(lines):
    gold = growth_gold(daily_totals(lines), top_k=None, split_days=True)
    per_day = gold.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.min("rank_volume").alias("a"),
                                       F.max("rank_volume").alias("b"), F.count_distinct("rank_volume").alias("c"),
                                       F.max("rank_trending").alias("t"), F.count_distinct("rank_trending").alias("u"))
    for r in per_day.collect():
        assert (r.a, r.b, r.c, r.t, r.u) == (1, r.n, r.n, r.n, r.n)


@pytest.mark.parametrize("k", [1, 5, 10])
def test_cut_keeps_between_k_and_twice_k_rows_a_day(lines, k):
    daily = daily_totals(lines)
    sizes = {r.date: r.n for r in daily.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = growth_gold(daily, top_k=k).groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.date for r in kept} == set(sizes)
    for r in kept:
        assert min(sizes[r.date], k) <= r.n <= 2 * k


def test_normalising_twice_changes_nothing(spark, small_dir):
    once = normalize_serving(tables.report_feed(spark, small_dir))
    twice = normalize_serving(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(lines):
    base = sorted(map(tuple, growth_gold(daily_totals(lines), top_k=10).collect()), key=repr)
    shuffled = lines.repartition(13).orderBy(F.rand(5))
    assert sorted(map(tuple, growth_gold(daily_totals(shuffled), top_k=10).collect()), key=repr) == base
