"""Restartable and incremental jobs.

Progress is recorded as one small marker file per completed day under
``_progress/`` next to the data; a day's data is swapped into place by rename
before its marker is written, so a stop at any point leaves either a complete
day with or without its marker (redone on restart, idempotently) or nothing
visible.  A marker says which input its day was made from, so a day whose input
has changed since is redone.  Every step reads its inputs from written files, so
lineage never grows across days.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.parsing import date_from_path
from pagetide.operators.rollup import daily_totals
from pagetide.operators.trends import abs_change, score_key, trend_score, with_daily_ranks
from pagetide.sources import store, tables

TOTALS = ("date", "page_title", "daily_views")
# Small days are totalled together up to this many landed lines.
LINES_PER_JOB = 50_000_000
GOLD_COLUMNS = ("date", "page_title", "daily_views", "prev_day_views", "abs_change", "trend_score",
                "rank_volume", "rank_trending")


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a number of days (used to rehearse restarts)."""


def _completed(fs: store.FileSystem, progress: str) -> dict[str, str]:
    """Marker text of every completed day."""
    return {n: fs.read_text(f"{progress}/{n}") for n in fs.list_names(progress) if not n.startswith((".", "_"))}


def landed_files(lines: DataFrame) -> dict[dt.date, list[Row]]:
    """The landed files of each date: path, lines and latest landing (UTC microseconds).

    There is one file per hour, so the list is bounded by the calendar.
    """
    files = (lines.groupBy("file_path")
             .agg(F.count(F.lit(1)).alias("lines"), F.unix_micros(F.max("landed_at")).alias("landed"))
             .withColumn("date", date_from_path("file_path")))
    days: dict[dt.date, list[Row]] = {}
    for row in files.collect():
        # A filter on the date would move below the count and parse the path of every line.
        if row.date is not None:
            days.setdefault(row.date, []).append(row)
    return dict(sorted(days.items()))


def lines_of(lines: DataFrame, files: list[Row]) -> DataFrame:
    """Lines of the given files; the paths reach the Parquet scan."""
    return lines.where(F.col("file_path").isin([f.file_path for f in files]))


def _jobs_of_days(days: dict[dt.date, list[Row]]) -> list[list[dt.date]]:
    """The dates in order, cut into runs of at most ``LINES_PER_JOB`` lines or one date."""
    runs: list[list[dt.date]] = []
    room = 0
    for d, files in days.items():
        lines = sum(f.lines for f in files)
        if not runs or lines > room:
            runs.append([])
            room = LINES_PER_JOB
        runs[-1].append(d)
        room -= lines
    return runs


def build_days_resumable(spark: SparkSession, lines: DataFrame, silver_root: str, *,
                         stop_after: int | None = None) -> DataFrame:
    """Daily totals of every day in ``lines``, written day by day into
    ``silver_root`` with a durable marker per completed day.

    Days are totalled in order, several small ones in one job that reads only their
    files, and completed one by one, so a stop costs at most one day or ``LINES_PER_JOB``
    lines of work.  On restart, completed days are skipped unless lines have landed for
    them since.  ``stop_after`` raises ``StopRequested`` after that many days were
    completed in this run.
    """
    fs = store.FileSystem(spark)
    progress = f"{silver_root}/_progress"
    done = _completed(fs, progress)
    pending = {}
    for d, files in landed_files(lines).items():
        seen = f"lines={sum(f.lines for f in files)} landed={max(f.landed or 0 for f in files)}"
        if done.get(d.isoformat()) != seen:
            pending[d] = files, seen
    for days in _jobs_of_days({d: files for d, (files, _) in list(pending.items())[:stop_after]}):
        files = [f for d in days for f in pending[d][0]]
        staging = store.stage_days(spark, daily_totals(lines_of(lines, files)), silver_root)
        for d in days:
            store.place_day(spark, silver_root, staging, d.year, d.month, d.day)
            fs.write_text(f"{progress}/{d.isoformat()}", pending[d][1])
    if stop_after is not None and len(pending) > stop_after:
        raise StopRequested(f"stopped after {stop_after} days")
    return store.read_silver(spark, silver_root).select(*TOTALS)


def silver_resume_after_stop(spark: SparkSession, data_dir: str, silver_root: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """Daily totals for every landed day, built so that a stopped run resumes
    without loss or double counting."""
    silver_root = silver_root or store.new_run_dir(spark, "silver_resume_after_stop") + "/silver"
    return build_days_resumable(spark, tables.dump_lines(spark, data_dir), silver_root, stop_after=stop_after)


def _read_mark(fs: store.FileSystem, path: str) -> dt.datetime | None:
    text = fs.read_text(path)
    return dt.datetime.fromisoformat(text.strip()) if text else None


def update_late_days(spark: SparkSession, lines: DataFrame, silver_root: str, until: dt.datetime) -> None:
    """Bring the silver store at ``silver_root`` up to lines landed at or before
    ``until``: only dates touched by lines landed after the recorded high-water
    mark are rebuilt (from all their files, and no others, up to ``until``), then
    ``until`` is recorded as the new mark."""
    fs = store.FileSystem(spark)
    mark_path = f"{silver_root}/_high_water_mark"
    mark = _read_mark(fs, mark_path)
    upto = lines.where(F.col("landed_at") <= F.lit(until))
    since = mark and int(mark.timestamp()) * 1_000_000 + mark.microsecond
    touched = [f for files in landed_files(upto).values()
               if since is None or any(f.landed > since for f in files) for f in files]
    if touched:
        store.write_days(spark, daily_totals(lines_of(upto, touched)), silver_root)
    fs.write_text(mark_path, until.astimezone(dt.timezone.utc).isoformat())


def silver_late_files(spark: SparkSession, data_dir: str, t1: dt.datetime | None = None,
                      t2: dt.datetime | None = None, silver_root: str | None = None) -> DataFrame:
    """Totals as of landing cutoff ``t1``, then updated incrementally to ``t2``,
    rebuilding only days touched by lines landed in between.  Defaults: ``t2`` is
    the latest landing and ``t1`` seven days earlier."""
    silver_root = silver_root or store.new_run_dir(spark, "silver_late_files") + "/silver"
    lines = tables.dump_lines(spark, data_dir)
    if t2 is None:
        t2 = lines.agg(F.max("landed_at")).collect()[0][0]
    if t2 is None:  # nothing has landed
        return daily_totals(lines).select(*TOTALS)
    if t1 is None:
        t1 = t2 - dt.timedelta(days=7)
    update_late_days(spark, lines, silver_root, t1)
    update_late_days(spark, lines, silver_root, t2)
    return store.read_silver(spark, silver_root).select(*TOTALS)


def _carry_state(today: DataFrame, state: DataFrame | None) -> DataFrame:
    """Every title's last observed views (``last_views``): today's value where the title
    has a row today (even NULL), else the carried value.  Titles ``seen`` today also have
    their date, and the carried value as ``prev_day_views``."""
    fresh = today.withColumn("seen", F.lit(True))
    if state is None:
        joined = fresh.withColumn("carried", F.lit(None).cast("long"))
    else:
        # One day is small beside all titles, so it is hashed and the state needs no sort.
        joined = (state.select("page_title", F.col("last_views").alias("carried"))
                  .join(fresh.hint("shuffle_hash"), "page_title", "full_outer"))
    return joined.select("page_title", F.when(F.col("seen"), F.col("daily_views")).otherwise(F.col("carried"))
                         .alias("last_views"), "seen", "date",
                         F.when(F.col("seen"), F.col("carried")).alias("prev_day_views"))


def _score_day(state: DataFrame) -> DataFrame:
    """Gold rows of the date that ``state`` was carried to."""
    scored = (state.where("seen").withColumnRenamed("last_views", "daily_views")
              .withColumns({"abs_change": abs_change(), "trend_score": trend_score()}))
    return with_daily_ranks(
        scored, {"rank_volume": [F.col("daily_views").desc_nulls_last(), F.col("page_title").asc()],
                 "rank_trending": [score_key().desc_nulls_last(), F.col("page_title").asc()]},
        split_days=True).select(*GOLD_COLUMNS)


def advance_gold_by_day(spark: SparkSession, silver_root: str, root: str, *,
                        stop_after: int | None = None) -> DataFrame:
    """Advance a trend-scored gold table one date at a time over the silver store
    at ``silver_root``.

    Each step reads only its day's directory (a filter on the partition columns)
    and the state left by the previous step.  The state (title, last observed
    views) is written after each date as its own version under ``root/state``;
    the date's gold rows go to ``root/gold``; a marker under ``root/_progress``
    completes the date.  A restart resumes from the state of the last completed
    date, or from before the earliest date that was added or rebuilt since.
    """
    fs = store.FileSystem(spark)
    progress, gold_root = f"{root}/_progress", f"{root}/gold"
    done, built = _completed(fs, progress), _completed(fs, f"{silver_root}/_progress")
    days = [dt.date(y, m, d) for y, m, d in store.list_days(spark, silver_root)]
    source = {d: built.get(d.isoformat()) or "complete" for d in days}
    kept = len(list(itertools.takewhile(lambda d: done.get(d.isoformat()) == source[d], days)))
    state = spark.read.parquet(f"{root}/state/{days[kept - 1].isoformat()}") if kept else None
    for n, d in enumerate(days[kept:]):
        if stop_after is not None and n >= stop_after:
            raise StopRequested(f"stopped after {n} days")
        today = (store.read_silver(spark, silver_root, year=d.year, month=d.month, day=d.day)
                 .select("date", "page_title", "daily_views"))
        state = store.publish(spark, _carry_state(today, state), f"{root}/state/{d.isoformat()}")
        store.replace_day(spark, _score_day(state), gold_root, d.year, d.month, d.day, GOLD_COLUMNS)
        # Later days were made from the state before this change.
        for later in [x for x in done if x > d.isoformat()]:
            fs.write_text(f"{progress}/{later}", "outdated")
            del done[later]
        fs.write_text(f"{progress}/{d.isoformat()}", source[d])
    if not fs.exists(gold_root):
        return spark.createDataFrame([], "date date, page_title string, daily_views bigint, prev_day_views bigint, "
                                         "abs_change bigint, trend_score double, rank_volume int, rank_trending int")
    return store.read_silver(spark, gold_root).select(*GOLD_COLUMNS)


def gold_incremental_days(spark: SparkSession, data_dir: str, root: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Daily totals of all landed lines, then gold advanced one date at a time
    with each title's last observed views carried forward as state."""
    root = root or store.new_run_dir(spark, "gold_incremental_days")
    build_days_resumable(spark, tables.dump_lines(spark, data_dir), f"{root}/silver")
    return advance_gold_by_day(spark, f"{root}/silver", root, stop_after=stop_after)
