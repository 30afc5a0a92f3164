"""Split row numbers equal window row numbers, also with one hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pagetide.operators.ranking import split_row_number


def test_split_row_number_equals_window_with_hot_group(spark):
    rng = random.Random(1)
    # Made-up rows: one group holds most rows, values repeat so ties need the title.
    rows = [("hot" if rng.random() < 0.6 else rng.choice([None, *(f"g{k}" for k in range(20))]), f"t{i}",
             rng.choice([None, 1, 2, 3, 50]))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "grp string, title string, v long")
    order = [F.col("v").desc_nulls_last(), F.col("title").asc()]
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    got = split_row_number(df, "grp", order, "r", partitions=7)
    def key(row):
        return tuple((x is None, x if x is not None else 0) for x in row)
    assert sorted(map(tuple, got.select("grp", "title", "v", "r").collect()), key=key) == \
        sorted(map(tuple, want.select("grp", "title", "v", "r").collect()), key=key)


def test_gold_with_split_days_equals_window_ranks(spark, small_dir):
    from pagetide.operators.rollup import daily_totals
    from pagetide.operators.trends import growth_gold, score_gold
    from pagetide.sources import tables
    daily = daily_totals(tables.dump_lines(spark, small_dir))
    cols = ["date", "page_title", "daily_views", "prev_day_views", "rank_volume", "rank_trending"]
    for build in (lambda **k: growth_gold(daily, top_k=10, **k), lambda **k: score_gold(daily, **k)):
        a = sorted(map(tuple, build(split_days=True).select(*cols).collect()))
        b = sorted(map(tuple, build(split_days=False).select(*cols).collect()))
        assert a == b
