"""Shared readers, totals as they were known, and changes of level, against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pagetide.operators.shifts import cheapest_cut, level_shifts
from pagetide.sources import tables

DAY = dt.date(2026, 3, 2)


@pytest.mark.parametrize("seed", range(30))
def test_cheapest_cut_of_short_series(seed):
    rng = random.Random(seed)
    values = np.array([rng.choice([0.0, 1.0, 3.0]) + (i > 6) * rng.choice([0, 4]) for i in range(rng.randint(4, 13))])
    cuts = [c for n in range(6) for c in itertools.combinations(range(2, len(values) - 1), n) if all(b - a >= 2 for a, b in zip((0, *c), (*c, len(values))))]
    cost = lambda c: sum(((part := values[a:b]) - part.mean()) @ (part - part.mean()) + 1.5 for a, b in zip((0, *c), (*c, len(values))))
    assert cheapest_cut(values, 1.5, 2) == min(cuts, key=lambda c: (round(cost(c), 7), len(c), c))


def test_lasting_shifts_but_no_spikes(spark):
    # Made-up traffic: a shift for good, a spike of two days, constant traffic, and a short series.
    series = {"shift": [100] * 10 + [900] * 10, "spike": [100] * 9 + [900] * 2 + [100] * 9, "flat": [50] * 30, "short": [1] * 6 + [900] * 7}
    rows = [(DAY + dt.timedelta(2 * i), t, v) for t, views in series.items() for i, v in enumerate(views)]
    rows += [(None, "shift", 5), (DAY - dt.timedelta(1), "shift", None), (DAY - dt.timedelta(2), "shift", -4)]
    got = level_shifts(spark.createDataFrame(rows, "date date, page_title string, daily_views long")).collect()
    assert [(r.page_title, r.shift_date) for r in got] == [("shift", DAY + dt.timedelta(20))]
    assert (got[0].level_before, got[0].level_after) == pytest.approx((100, 900))
