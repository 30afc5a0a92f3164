"""Streaming jobs against a brute-force replay of the same landings, for several
trigger sizes and across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetide.streaming import jobs
from pagetide.streaming.sources import LANDED_LINE_SCHEMA, landed_lines_stream

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TITLES = ["Alpha", "Beta", "Gamma", "Special:X", "Delta"]


def _landings(seed: int = 3) -> list[tuple[dt.datetime, list[tuple]]]:
    """Made-up landings: mostly on-time hourly files, some days late, one landed twice."""
    rng = random.Random(seed)
    landings = []
    for h in range(0, 24 * 4):
        hour = BASE + dt.timedelta(hours=h)
        delay = dt.timedelta(minutes=30) if rng.random() > 0.12 else dt.timedelta(hours=rng.randint(20, 80))
        path = (f"bronze/year={hour:%Y}/month={hour:%m}/day={hour:%d}/pageviews-{hour:%Y%m%d-%H}0000.gz")
        lines = [(path, rng.choice(["en", "en.m", "de"]), rng.choice(TITLES),
                  str(rng.choice([1, 5, 50, 400, 900, 2000]) * (1 + (h // 24) % 3)), "0")
                 for _ in range(rng.randint(3, 8))]
        landings.append((hour + delay, lines))
        if h == 30:
            landings.append((hour + dt.timedelta(days=3), lines))
    landings.sort(key=lambda x: x[0])
    return landings


def _write(landing_dir: str, landings) -> None:
    os.makedirs(landing_dir, exist_ok=True)
    for i, (at, lines) in enumerate(landings):
        table = pa.table({
            "file_path": [l[0] for l in lines], "domain_code": [l[1] for l in lines],
            "page_title": [l[2] for l in lines], "count_views": [l[3] for l in lines],
            "response_size": [l[4] for l in lines],
            "landed_at": pa.array([at] * len(lines), pa.timestamp("us", tz="UTC"))})
        path = os.path.join(landing_dir, f"landing-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (at.timestamp(), at.timestamp()))


def _hour(path: str) -> dt.datetime:
    stamp = path.rsplit("pageviews-", 1)[1][:11]
    return dt.datetime.strptime(stamp, "%Y%m%d-%H").replace(tzinfo=dt.timezone.utc)


def _kept(domain, title):
    return domain in ("en", "en.m") and title and not title.startswith("Special:")


def _expected_hourly(landings, n=10, lateness=dt.timedelta(hours=24)):
    sums, seen_max = {}, None
    for _, lines in landings:
        hours = [_hour(l[0]) for l in lines]
        for l, h in zip(lines, hours):
            if seen_max is not None and h < seen_max - lateness:
                continue
            if _kept(l[1], l[2]):
                sums[(h, l[2])] = sums.get((h, l[2]), 0) + int(l[3])
        m = max(hours)
        seen_max = m if seen_max is None else max(seen_max, m)
    out = []
    for h in sorted({k[0] for k in sums}):
        ranked = sorted(((t, v) for (hh, t), v in sums.items() if hh == h), key=lambda x: (-x[1], x[0]))[:n]
        out += [(h.replace(tzinfo=None), i + 1, t, v) for i, (t, v) in enumerate(ranked)]
    return out


def _expected_alerts(landings, k=10, threshold=500, close=dt.timedelta(hours=48)):
    sums, seen_max = {}, None
    for _, lines in landings:
        hours = [_hour(l[0]) for l in lines]
        through = max([seen_max] + hours if seen_max else hours)
        for l, h in zip(lines, hours):
            day = h.replace(hour=0)
            if day + close <= through:
                continue
            if _kept(l[1], l[2]):
                sums[(day.date(), l[2])] = sums.get((day.date(), l[2]), 0) + int(l[3])
        seen_max = through
    last, out = {}, []
    for d in sorted({k[0] for k in sums}):
        rows = []
        for (dd, t), v in sums.items():
            if dd != d:
                continue
            prev = last.get(t)
            pct = (v - prev) / prev * 100 if prev is not None and prev >= threshold and v > 0 else 0.0
            rows.append((t, v, prev, pct))
        for t, v, _, _ in rows:
            last[t] = v
        top = sorted((r for r in rows if r[3] > 0), key=lambda r: (-r[3], r[0]))[:k]
        out += [(d, i + 1, t, v, p, pct) for i, (t, v, p, pct) in enumerate(top)]
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("per_trigger", [6, 1000])
def test_hourly_top_matches_replay(spark, tmp_path, per_trigger):
    landings = _landings()
    _write(str(tmp_path / "in"), landings)
    out = str(tmp_path / "out")
    stream = landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=per_trigger)
    jobs.start_hourly_totals(spark, stream, out, lateness_hours=24).awaitTermination()
    got = [(h, p, t, v) for h, p, t, v in _rows(jobs.read_hourly_top(spark, out, n=10))]
    assert got == sorted(_expected_hourly(landings))


def test_hourly_top_survives_restart(spark, tmp_path):
    landings = _landings(seed=5)
    half = len(landings) // 2
    _write(str(tmp_path / "in"), landings[:half])
    out = str(tmp_path / "out")
    jobs.start_hourly_totals(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=20),
                             out).awaitTermination()
    more = str(tmp_path / "more")
    _write(more, landings)
    for name in sorted(os.listdir(more))[half:]:
        os.rename(os.path.join(more, name), str(tmp_path / "in" / name))
    jobs.start_hourly_totals(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=20),
                             out).awaitTermination()
    assert _rows(jobs.read_hourly_top(spark, out, n=10)) == sorted(_expected_hourly(landings))


@pytest.mark.parametrize("per_trigger", [5, 1000])
def test_spike_alerts_match_replay(spark, tmp_path, per_trigger):
    landings = _landings(seed=11)
    _write(str(tmp_path / "in"), landings)
    out = str(tmp_path / "out")
    stream = landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=per_trigger)
    jobs.start_spike_alerts(spark, stream, out, k=3, threshold=500).awaitTermination()
    jobs.close_open_dates(spark, out, k=3, threshold=500)
    got = _rows(jobs.read_spike_alerts(spark, out))
    want = sorted(_expected_alerts(landings, k=3))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(g[5] == pytest.approx(w[5]) for g, w in zip(got, want))


def test_daily_totals_stream_counts_every_line_once(spark, tmp_path):
    landings = _landings(seed=2)
    _write(str(tmp_path / "in"), landings)
    out = str(tmp_path / "out")
    jobs.start_daily_totals(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=13),
                            out).awaitTermination()
    # Restarting with nothing new must not change the totals.
    jobs.start_daily_totals(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=13),
                            out).awaitTermination()
    want = {}
    for _, lines in landings:
        for l in lines:
            if _kept(l[1], l[2]):
                key = (_hour(l[0]).date(), l[2])
                want[key] = want.get(key, 0) + int(l[3])
    got = {(r.date, r.page_title): r.daily_views for r in jobs.read_daily_totals(spark, out).collect()}
    assert got == want


def test_compaction_keeps_totals_across_later_batches(spark, tmp_path):
    landings = _landings(seed=4)
    half = len(landings) // 2
    _write(str(tmp_path / "in"), landings[:half])
    out = str(tmp_path / "out")

    def run():
        jobs.start_hourly_totals(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=25),
                                 out).awaitTermination()

    run()
    before = _rows(jobs.read_hourly_top(spark, out, n=10))
    jobs.compact_hourly_totals(spark, out)
    assert _rows(jobs.read_hourly_top(spark, out, n=10)) == before
    more = str(tmp_path / "more")
    _write(more, landings)
    for name in sorted(os.listdir(more))[half:]:
        os.rename(os.path.join(more, name), str(tmp_path / "in" / name))
    run()
    jobs.compact_hourly_totals(spark, out)
    run()
    assert _rows(jobs.read_hourly_top(spark, out, n=10)) == sorted(_expected_hourly(landings))


def test_spike_alerts_with_compaction_midway(spark, tmp_path):
    landings = _landings(seed=8)
    half = len(landings) // 2
    _write(str(tmp_path / "in"), landings[:half])
    out = str(tmp_path / "out")

    def run():
        jobs.start_spike_alerts(spark, landed_lines_stream(spark, str(tmp_path / "in"), files_per_trigger=30),
                                out, k=3).awaitTermination()

    run()
    jobs.compact_spike_partials(spark, out)
    more = str(tmp_path / "more")
    _write(more, landings)
    for name in sorted(os.listdir(more))[half:]:
        os.rename(os.path.join(more, name), str(tmp_path / "in" / name))
    run()
    jobs.close_open_dates(spark, out, k=3)
    got = _rows(jobs.read_spike_alerts(spark, out))
    want = sorted(_expected_alerts(landings, k=3))
    assert [g[:5] for g in got] == [w[:5] for w in want]


def test_paths_are_parsed_once_per_landed_file(spark):
    # Made-up lines: two files of ten lines each, of which the second lands a day later.
    landings = [(BASE + dt.timedelta(days=d),
                 f"bronze/year=2026/month=03/day=0{d + 1}/pageviews-2026030{d + 1}-050000.gz") for d in (0, 1)]
    batch = spark.createDataFrame([(path, "en", "Alpha", "3", "0", at) for at, path in landings for _ in range(10)],
                                  LANDED_LINE_SCHEMA)
    files = jobs._landed_files(batch, None, inclusive=False)
    hours = [int((BASE + dt.timedelta(days=d, hours=5)).timestamp()) * 1_000_000 for d in (0, 1)]
    assert [r.bound_us for r in files.orderBy("landing").collect()] == [None, hours[0]]
    sums = jobs._article_views(batch, files.localCheckpoint(), "date", "views")
    assert sorted(tuple(r) for r in sums.collect()) == [(dt.date(2026, 3, d), "Alpha", 30) for d in (1, 2)]
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(count_views" in plan and "regexp_extract(file_path" not in plan
