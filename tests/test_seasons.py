"""Hourly forecasts of made-up series with a rhythm, with gaps and without history, and of the landed lines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pagetide.operators.seasons import WEEK, coming_week, seasonal_forecast
from pagetide.plans import analytics

START = 490_000  # an hour in 2025


def rhythm(weeks: int, seed: int, growth: float = 0.0, noise: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    hours = np.arange(START, START + weeks * WEEK)
    rng = np.random.default_rng(seed)
    shape = 1000 * (1 + 0.5 * np.sin(hours % 24 / 24 * 2 * np.pi)) * np.where(hours % WEEK < 48, 0.6, 1.0) * (1 + growth * (hours - START) / WEEK)
    return hours, (shape * (1 + noise * rng.standard_normal(len(hours)))).clip(0).astype(np.int64)


@pytest.mark.parametrize("seed,growth", [(1, 0.0), (2, 0.0), (3, 0.1), (4, -0.05)])
def test_forecast_beats_repeating_the_last_week(seed, growth):
    hours, views = rhythm(8, seed, growth)
    cut = 7 * WEEK
    found = coming_week(hours, views, START + cut)
    repeated = views[cut - WEEK:cut]
    assert np.abs(found - views[cut:]).sum() < 0.95 * np.abs(repeated - views[cut:]).sum()
    changed = np.concatenate([views[:cut], views[cut:] * 9])
    assert (coming_week(hours, changed, START + cut) == found).all()


def test_exact_rhythm_and_missing_hours():
    hours, views = rhythm(5, 0, noise=0)
    assert coming_week(hours, views, START + 5 * WEEK) == pytest.approx(views[:WEEK], rel=0.01)
    gone = hours % WEEK != 30  # an hour of the week that is never known
    found = coming_week(hours[gone], views[gone], START + 5 * WEEK)
    same_day_hour = views[gone & (hours % 24 == 6)].mean()
    assert found[(30 - START) % WEEK] == pytest.approx(same_day_hour)
    assert (coming_week(hours[:0], views[:0], START) == 0).all() and (coming_week(hours[:1], views[:1], START + 1) == views[0]).all()


def test_series_are_forecast_apart(spark):
    at = lambda h: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    rows = [("a", at(h), 5) for h in range(400) if h != 390] + [("b", at(h), 1) for h in (0, 0, 3)] + [(None, at(1), 7), ("c", at(1), None), ("b", None, 3)]
    got = seasonal_forecast(spark.createDataFrame(rows, "project string, hour timestamp, views long"), "project").collect()
    by = {p: sorted((r for r in got if r.project == p), key=lambda r: r.hour) for p in ("a", "b", "c", None)}
    assert [len(by[p]) for p in ("a", "b", "c", None)] == [336, 336, 0, 336]
    assert all(r.forecast == pytest.approx(5) for r in by["a"]) and [r.kind for r in by["a"]] == ["test"] * WEEK + ["future"] * WEEK
    assert [r.actual for r in by["a"]] == [None if h == 390 else 5 for h in range(232, 400)] + [None] * WEEK
    assert by["b"][WEEK - 4].actual == 2 and by["b"][WEEK - 1].actual == 1 and all(r.forecast == 0 for r in by["b"][:WEEK])
    assert seasonal_forecast(spark.createDataFrame([], "hour timestamp, views long")).collect() == []


def test_traffic_of_landed_lines(spark, data_root):
    got = analytics.seasonal_forecast(spark, f"{data_root}/sf0.01").collect()
    known = {r[0]: r[1] for r in analytics.hourly_traffic(spark, f"{data_root}/sf0.01").collect() if r[1] is not None}
    week = dt.timedelta(hours=WEEK)
    both = [r for r in got if r.kind == "test" and r.hour in known and r.hour - week in known]
    assert len(got) == 2 * WEEK and all(r.forecast >= 0 for r in got) and len(both) > 50
    assert all(r.actual == known.get(r.hour) for r in got)
    assert sum(abs(r.forecast - r.actual) for r in both) <= sum(abs(known[r.hour - week] - r.actual) for r in both)
