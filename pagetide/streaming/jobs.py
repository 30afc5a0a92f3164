"""Structured Streaming jobs over landed lines.

Each job is a ``foreachBatch`` sink behind Spark's checkpointed offsets.  Every
write a batch makes is keyed by its batch id and replaces an earlier attempt of
the same batch, so a restart that replays the last batch neither loses nor
repeats lines.  Aggregates are stored as per-batch partial sums partitioned by
day, so no state grows without bound inside the stream, and readers sum the
partials (a cheap, partition-pruned aggregate).

Lateness is decided per landing, in ``landed_at`` order, from the largest hour
that arrived strictly earlier (carried across batches in a small state file),
so results do not depend on how many files a trigger picks up.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.parsing import date_from_path, file_hour, parse_views
from pagetide.operators.selection import english_articles, is_kept
from pagetide.sources import store


class _BatchState:
    """Small per-batch JSON state files: ``<root>/<batch_id>.json``.  The state a
    batch sees is that of the highest earlier batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.fs, self.root = store.FileSystem(spark), root

    def before(self, batch_id: int) -> dict:
        # Usually the previous batch left its state; list the folder only when it did not.
        previous = self.fs.read_text(f"{self.root}/{batch_id - 1}.json") if batch_id > 0 else None
        if previous:
            return json.loads(previous)
        ids = [int(n[:-5]) for n in self.fs.list_names(self.root) if n.endswith(".json") and n[:-5].isdigit()]
        earlier = [i for i in ids if i < batch_id]
        if not earlier:
            return {}
        return json.loads(self.fs.read_text(f"{self.root}/{max(earlier)}.json") or "{}")

    def save(self, batch_id: int, state: dict) -> None:
        self.fs.write_text(f"{self.root}/{batch_id}.json", json.dumps(state))


def _landed_files(batch: DataFrame, prev_max_us: int | None, *, inclusive: bool) -> DataFrame:
    """One row per landed file of the batch: ``landing``, ``path``, the ``hour`` and ``date`` in its path, and
    ``bound_us``, the largest file hour (epoch microseconds) that arrived strictly earlier (``inclusive=False``) or
    up to and including this landing (``inclusive=True``), counting earlier batches through ``prev_max_us``.

    Paths are parsed once per file, not per line, and the ordered window sees only these few rows.
    """
    files = (batch.select(F.col("landed_at").alias("landing"), F.col("file_path").alias("path")).distinct()
             .withColumns({"hour": file_hour("path"), "date": date_from_path("path")}))
    arrived = (Window.orderBy(F.unix_micros("landing"))
               .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    bound = F.max(F.unix_micros("hour")).over(arrived)
    if prev_max_us is not None:
        bound = F.greatest(bound, F.lit(prev_max_us))
    return files.withColumn("bound_us", F.when(F.col("landing").isNotNull(), bound))


def _article_views(batch: DataFrame, files: DataFrame, per: str, name: str) -> DataFrame:
    """Views of English articles in the batch's lines from ``files``, summed as ``name`` per title and ``per``
    (``hour`` or ``date`` of the file)."""
    of_file = F.col("landed_at").eqNullSafe(F.col("landing")) & F.col("file_path").eqNullSafe(F.col("path"))
    return (batch.where(is_kept()).withColumn("views", parse_views("count_views"))
            .join(F.broadcast(files.select("landing", "path", per)), of_file)
            .groupBy(per, "page_title").agg(F.try_sum("views").alias(name)))


def _largest_hour(files: DataFrame, prev_max_us: int | None) -> int | None:
    largest = files.agg(F.max(F.unix_micros("hour"))).collect()[0][0]
    return max((v for v in (prev_max_us, largest) if v is not None), default=None)


def _publish_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int, partition_by: str) -> None:
    """Write this batch's rows under ``root/batch=<id>``, replacing an earlier attempt."""
    staging = f"{root}/_staging/batch={batch_id}-{dt.datetime.now(dt.timezone.utc).strftime('%H%M%S%f')}"
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(staging)
    store.swap_in(spark, root, f"batch={batch_id}", staging)


def _run(stream: DataFrame, process, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- partial sums and their compaction ------------------------------------------------------------

def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    names = store.FileSystem(spark).list_names(root)
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and n[6:].isdigit())


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    if not _batch_ids(spark, root):
        return None
    try:
        return spark.read.option("basePath", root).parquet(root)
    except AnalysisException:  # batch folders exist but hold no rows yet
        return None


def read_partials(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every partial sum written so far: the latest compacted generation plus the
    batches after it (a filter on the ``batch`` partition column)."""
    pointer = store.FileSystem(spark).read_text(f"{out_dir}/_compacted/CURRENT")
    batches = _read_batches(spark, f"{out_dir}/partials")
    if not pointer:
        return batches.drop("batch") if batches is not None else None
    state = json.loads(pointer)
    base = spark.read.parquet(state["path"])
    if batches is not None:
        base = base.select(*batches.drop("batch").columns)
    if batches is None:
        return base
    return base.unionByName(batches.where(F.col("batch") > state["through"]).drop("batch"))


def compact_partials(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> None:
    """Sum every partial up to the latest written batch into one generation and
    point readers at it.

    The pointer file is replaced atomically, so a reader sees either the old or
    the new generation, never both; batches written later are read on top of it.
    A batch replayed after a restart rewrites the same rows, which the pointer
    already covers.  Superseded partial folders are left in place.
    """
    root = f"{out_dir}/partials"
    ids = _batch_ids(spark, root)
    fs = store.FileSystem(spark)
    previous = fs.read_text(f"{out_dir}/_compacted/CURRENT")
    state = json.loads(previous) if previous else None
    done = state["through"] if state else -1
    if not ids or ids[-1] <= done:
        return
    through = ids[-1]
    batches = _read_batches(spark, root)
    rows = batches.where((F.col("batch") > done) & (F.col("batch") <= through)).drop("batch")
    if state:
        rows = spark.read.parquet(state["path"]).unionByName(rows)
    summed = rows.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values))
    path = f"{out_dir}/_compacted/through={through}"
    store.publish(spark, summed, path, partition_by="date" if "date" in keys else None)
    fs.write_text(f"{out_dir}/_compacted/CURRENT", json.dumps({"through": through, "path": path}))


# -- daily totals -------------------------------------------------------------------------------

def start_daily_totals(spark: SparkSession, lines: DataFrame, out_dir: str, *,
                       trigger_once: bool = True) -> StreamingQuery:
    """Maintain daily English article totals from a stream of landed lines.

    Every line counts, however late.  Each batch writes its partial sums per
    (date, title) under ``out_dir/partials``; ``read_daily_totals`` sums them.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        partial = (english_articles(batch).groupBy("date", "page_title")
                   .agg(F.try_sum("views").alias("daily_views")))
        _publish_batch(spark, partial, f"{out_dir}/partials", batch_id, "date")

    return _run(lines, process, f"{out_dir}/_checkpoint", trigger_once)


def read_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """(date, page_title, daily_views) as of the last completed batch."""
    partials = read_partials(spark, out_dir)
    if partials is None:
        return spark.createDataFrame([], "date date, page_title string, daily_views bigint")
    return partials.groupBy("date", "page_title").agg(F.try_sum("daily_views").alias("daily_views"))


def compact_daily_totals(spark: SparkSession, out_dir: str) -> None:
    compact_partials(spark, out_dir, ["date", "page_title"], ["daily_views"])


# -- hourly top articles with a lateness cut ------------------------------------------------------

def start_hourly_totals(spark: SparkSession, lines: DataFrame, out_dir: str, *, lateness_hours: int = 24,
                        trigger_once: bool = True) -> StreamingQuery:
    """Hourly views per title from a stream, dropping lines whose hour is more than
    ``lateness_hours`` behind the largest hour that arrived strictly earlier."""
    state = _BatchState(spark, f"{out_dir}/_watermark")
    lateness_us = lateness_hours * 3_600_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        prev_max = state.before(batch_id).get("max_hour_us")
        files = _landed_files(batch, prev_max, inclusive=False).persist()
        accepted = files.where(F.col("bound_us").isNull()
                               | (F.unix_micros("hour") >= F.col("bound_us") - lateness_us))
        partial = (_article_views(batch, accepted, "hour", "views")
                   .withColumn("date", F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int"))))
        new_max = _largest_hour(files, prev_max)
        _publish_batch(spark, partial, f"{out_dir}/partials", batch_id, "date")
        files.unpersist()
        state.save(batch_id, {"max_hour_us": new_max})

    return _run(lines, process, f"{out_dir}/_checkpoint", trigger_once)


def compact_hourly_totals(spark: SparkSession, out_dir: str) -> None:
    compact_partials(spark, out_dir, ["hour", "page_title", "date"], ["views"])


def read_hourly_top(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """(hour, position, page_title, views): the ``n`` busiest titles of each hour."""
    partials = read_partials(spark, out_dir)
    if partials is None:
        return spark.createDataFrame([], "hour timestamp, position int, page_title string, views bigint")
    hourly = partials.groupBy("hour", "page_title").agg(F.try_sum("views").alias("views"))
    w = Window.partitionBy("hour").orderBy(F.col("views").desc_nulls_last(), F.col("page_title").asc())
    return (hourly.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select("hour", "position", "page_title", "views"))


# -- spike alerts when a day closes ---------------------------------------------------------------

def start_spike_alerts(spark: SparkSession, lines: DataFrame, out_dir: str, *, k: int = 10,
                       threshold: int = 500, close_after_hours: int = 48,
                       trigger_once: bool = True) -> StreamingQuery:
    """Emit each date's fastest growing titles once the date closes.

    Date D closes when a line with file hour >= D + ``close_after_hours`` arrives;
    lines of D arriving then or later are ignored.  Accepted lines' partial sums
    per (date, title) are kept by batch; when dates close, their totals are
    summed, compared with each title's last closed total (carried as state) and
    the top ``k`` positive growths are appended to ``out_dir/alerts``.
    """
    state = _BatchState(spark, f"{out_dir}/_watermark")
    close_us = close_after_hours * 3_600_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = state.before(batch_id)
        prev_max = prev.get("max_hour_us")
        files = _landed_files(batch, prev_max, inclusive=True).persist()
        day_start = F.unix_date("date").cast("long") * 86_400_000_000
        accepted = files.where(F.col("bound_us").isNull() | (day_start + close_us > F.col("bound_us")))
        new_max = _largest_hour(files, prev_max)
        _publish_batch(spark, _article_views(batch, accepted, "date", "daily_views"), f"{out_dir}/partials",
                       batch_id, "date")
        files.unpersist()
        closed_before = prev.get("closed_through")
        # Date D is closed once D's midnight + close <= the largest hour: D <= date(max - close).
        closed_through = _date_from_us(new_max - close_us) if new_max is not None else None
        _close_dates(spark, out_dir, batch_id, closed_before, closed_through, k, threshold)
        state.save(batch_id, {"max_hour_us": new_max,
                              "closed_through": max(filter(None, (closed_through, closed_before)), default=None)})

    return _run(lines, process, f"{out_dir}/_checkpoint", trigger_once)


def _date_from_us(us: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).date().isoformat()


def _close_dates(spark: SparkSession, out_dir: str, batch_id: int, after: str | None, through: str | None,
                 k: int, threshold: int) -> None:
    """Close dates in (after, through]: total them, derive growth against each
    title's last closed total, append the top ``k`` alerts and advance the state."""
    if through is None or (after is not None and through <= after):
        return
    partials = read_partials(spark, out_dir)
    if partials is None:
        return
    cond = F.col("date") <= F.lit(through).cast("date")
    if after is not None:
        cond = cond & (F.col("date") > F.lit(after).cast("date"))
    closed = partials.where(cond).groupBy("date", "page_title").agg(F.try_sum("daily_views").alias("daily_views"))
    last = _state_before(spark, out_dir, batch_id)
    history = closed.withColumn("is_new", F.lit(True))
    if last is not None:
        history = history.unionByName(last.withColumn("is_new", F.lit(False)))
    w = Window.partitionBy("page_title").orderBy("date")
    scored = (history.withColumn("prev_day_views", F.lag("daily_views").over(w)).where(F.col("is_new"))
              .withColumn("view_delta_pct",
                          F.when((F.col("prev_day_views") >= threshold) & (F.col("daily_views") > 0),
                                 (F.col("daily_views") - F.col("prev_day_views")) / F.col("prev_day_views") * 100)
                          .otherwise(F.lit(0.0)).cast("double")))
    rank = Window.partitionBy("date").orderBy(F.col("view_delta_pct").desc(), F.col("page_title").asc())
    alerts = (scored.where(F.col("view_delta_pct") > 0).withColumn("position", F.row_number().over(rank))
              .where(F.col("position") <= k)
              .select("date", "position", "page_title", "daily_views", "prev_day_views", "view_delta_pct"))
    store.publish(spark, alerts, f"{out_dir}/alerts/batch={batch_id}")
    w_last = Window.partitionBy("page_title").orderBy(F.col("date").desc())
    new_state = (history.withColumn("rn", F.row_number().over(w_last)).where(F.col("rn") == 1)
                 .select("page_title", "date", "daily_views"))
    store.publish(spark, new_state, f"{out_dir}/_state/batch={batch_id}")


def _state_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    """Each title's last closed total as left by the latest batch before ``batch_id``,
    so a replayed batch starts from the same state as its first attempt."""
    names = store.FileSystem(spark).list_names(f"{out_dir}/_state")
    ids = [int(n[6:]) for n in names if n.startswith("batch=") and n[6:].isdigit()]
    earlier = [i for i in ids if i < batch_id]
    return spark.read.parquet(f"{out_dir}/_state/batch={max(earlier)}") if earlier else None


_FINAL_BATCH = 1 << 40


def close_open_dates(spark: SparkSession, out_dir: str, *, k: int = 10, threshold: int = 500) -> None:
    """At the end of the stream, close every date still open."""
    state = _BatchState(spark, f"{out_dir}/_watermark")
    last = state.before(1 << 62)
    partials = read_partials(spark, out_dir)
    if partials is None:
        return
    top = partials.agg(F.max("date")).collect()[0][0]
    if top is not None:
        _close_dates(spark, out_dir, _FINAL_BATCH, last.get("closed_through"), top.isoformat(), k, threshold)


def compact_spike_partials(spark: SparkSession, out_dir: str) -> None:
    compact_partials(spark, out_dir, ["date", "page_title"], ["daily_views"])


def read_spike_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    if not store.FileSystem(spark).exists(f"{out_dir}/alerts"):
        return spark.createDataFrame([], "date date, position int, page_title string, daily_views bigint, "
                                         "prev_day_views bigint, view_delta_pct double")
    return (spark.read.option("basePath", f"{out_dir}/alerts").parquet(f"{out_dir}/alerts")
            .select("date", "position", "page_title", "daily_views", "prev_day_views", "view_delta_pct"))
