"""Day-over-day metrics and daily rankings (the gold layer).

The previous value of a title is the value on its previous *observed* day,
however old: the calendar is not filled.  Ranks are row numbers per date with
``page_title`` ascending as the final tie-breaker, so results are deterministic.

Plan shape: one shuffle on ``page_title`` for the lag, then one shuffle on
``date`` shared by both rank windows (they have the same partitioning, so
Spark sorts twice over a single exchange).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.operators.ranking import split_row_number


def with_previous_views(daily: DataFrame, order: list[Column] | None = None,
                        value: str = "daily_views") -> DataFrame:
    """Adds ``prev_day_views``: the title's value on its previous row by date."""
    order = order or [F.col("date").asc()]
    w = Window.partitionBy("page_title").orderBy(*order)
    return daily.withColumn("prev_day_views", F.lag(value).over(w))


def view_delta_pct(threshold: int = settings.GROWTH_THRESHOLD) -> Column:
    """Percent growth when the previous value reaches ``threshold`` and views are
    positive; otherwise 0.0 (also when either is NULL).  A fall to zero is 0."""
    cur, prev = F.col("daily_views"), F.col("prev_day_views")
    return (F.when((prev >= threshold) & (cur > 0), (cur - prev) / prev * 100)
            .otherwise(F.lit(0.0)).cast("double"))


def abs_change() -> Column:
    """Signed change from the previous value."""
    return F.col("daily_views") - F.col("prev_day_views")


def trend_score() -> Column:
    """``abs_change * ln(1 + daily_views)``; NULL without a previous value or when
    ``1 + daily_views`` is not positive."""
    views = F.col("daily_views")
    return F.when(F.col("prev_day_views").isNotNull() & (views + 1 > 0),
                  (views - F.col("prev_day_views")) * F.ln(views + 1)).cast("double")


def score_key() -> Column:
    """``trend_score`` as an ordering key: rounded to 6 decimals so that scores equal
    in exact arithmetic (-16 ln 9 and -32 ln 3) tie, whatever the last bit of the
    logarithm, and fall through to the next key."""
    return F.round(F.col("trend_score"), 6)


def daily_rank(*order: Column) -> Column:
    """Row number within each date."""
    return F.row_number().over(Window.partitionBy("date").orderBy(*order))


def with_daily_ranks(df: DataFrame, ranks: dict[str, list[Column]], *, split_days: bool = False) -> DataFrame:
    """Adds one row-number column per entry of ``ranks`` (name -> order) within each date.

    ``split_days`` numbers rows with range partitioning instead of one window
    partition per date, so a date holding a large share of the rows is spread
    over many tasks (see ``operators.ranking``).
    """
    for name, order in ranks.items():
        if split_days:
            df = split_row_number(df, "date", order, name)
        else:
            df = df.withColumn(name, daily_rank(*order))
    return df


def growth_gold(daily: DataFrame, *, threshold: int = settings.GROWTH_THRESHOLD,
                top_k: int | None = settings.GOLD_TOP_K, split_days: bool = False) -> DataFrame:
    """Previous views, percent growth and both daily ranks; keeps rows ranked
    within ``top_k`` by volume or by growth (all rows when ``top_k`` is None).

    Kept rows carry both exact ranks, so the cut is applied after both windows.
    """
    ranked = with_daily_ranks(
        with_previous_views(daily).withColumn("view_delta_pct", view_delta_pct(threshold)),
        {"rank_volume": [F.col("daily_views").desc_nulls_last(), F.col("page_title").asc()],
         "rank_trending": [F.col("view_delta_pct").desc_nulls_last(), F.col("page_title").asc()]},
        split_days=split_days)
    if top_k is None:
        return ranked
    return ranked.where((F.col("rank_volume") <= top_k) | (F.col("rank_trending") <= top_k))


def score_gold(daily: DataFrame, *, split_days: bool = False) -> DataFrame:
    """Previous views, signed change, trend score and both daily ranks for every row."""
    scored = (with_previous_views(daily)
              .withColumn("abs_change", abs_change())
              .withColumn("trend_score", trend_score()))
    return with_daily_ranks(
        scored,
        {"rank_volume": [F.col("daily_views").desc_nulls_last(), F.col("page_title").asc()],
         "rank_trending": [score_key().desc_nulls_last(), F.col("page_title").asc()]},
        split_days=split_days)
