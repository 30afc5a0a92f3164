"""Lasting changes of level in series: the cheapest cut of each series into parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.workers import ship_package_code

CLOSE = 1e-9  # costs this near to each other are equal; the rest is rounding


def cheapest_cut(values: np.ndarray, penalty: float, least: int) -> tuple[int, ...]:
    """Where the parts of a series begin, except the first.

    A cut costs the squared deviations from each part's mean and ``penalty`` a part; parts have
    ``least`` values or more.  Of equally cheap cuts, that with fewest parts, then with the
    earliest shifts, is taken.  The best cut up to each value follows from those before it.
    """
    sums = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values * values)))
    cost = np.full(len(values) + 1, np.inf)
    cost[0] = 0
    shifts: list[tuple[int, ...]] = [()] * (len(values) + 1)
    for end in range(least, len(values) + 1):
        begin = np.arange(end - least + 1)
        deviation = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + deviation + penalty
        cost[end] = total.min()
        cuts = [shifts[i] + (int(i),) if i else () for i in np.flatnonzero(total <= cost[end] + CLOSE)]
        shifts[end] = min(cuts, key=lambda cut: (len(cut), cut))
    return shifts[-1]


def level_shifts(daily: DataFrame, *, penalty: float = 5.0, least_days: int = 7) -> DataFrame:
    """(page_title, shift_date, level_before, level_after) from (date, page_title, daily_views), one row
    for each day and title.

    Views are compared by their logarithm, so that a doubling counts alike for large and small
    articles.  Rows without a date or with NULL or negative views are left out, then titles with
    fewer than two parts' worth of rows.  A title's series has one value a day, so each is
    searched whole."""
    ship_package_code()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for title, days in zip(batch["page_title"], batch["days"]):
                values = np.log1p([float(d["daily_views"]) for d in days])
                bounds = [0, *cheapest_cut(values, penalty, least_days), len(values)]
                levels = [float(np.expm1(values[a:b].mean())) for a, b in zip(bounds, bounds[1:])]
                rows += [(title, days[at]["date"], *pair) for at, pair in zip(bounds[1:], zip(levels, levels[1:]))]
            yield pd.DataFrame(rows, columns=["page_title", "shift_date", "level_before", "level_after"])

    series = (daily.where(F.col("date").isNotNull() & (F.col("daily_views") >= 0)).groupBy("page_title")
              .agg(F.sort_array(F.collect_list(F.struct("date", "daily_views"))).alias("days")).where(F.size("days") >= 2 * least_days))
    return series.mapInPandas(search, "page_title string, shift_date date, level_before double, level_after double")
