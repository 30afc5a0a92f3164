"""Storage of the silver and gold layers on any Hadoop-compatible file system.

Layout of the daily-totals (silver) store::

    <root>/year=YYYY/month=MM/day=DD/part-*.parquet    (date, page_title, daily_views)

Directory names are zero-padded so that a rerun of a day lands in the same
directory.  New data is written to a staging folder first and appears by rename.

A month that already has data is replaced by a new version,
``<root>/_months/year=YYYY/month=MM/version=NNNNNN/day=DD/``, and readers follow
the highest version.  The old month stays in place, so a stop at any point
leaves either the whole old month or the whole new one.  A replaced day is moved
into ``<root>/_replaced/`` rather than deleted.  Spark's partition discovery
ignores folders whose names start with ``_``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.parsing import date_from_parts

SILVER_COLUMNS = ("date", "page_title", "daily_views")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    ``spark.pagetide.storeDir`` when set; otherwise a folder below the cluster's
    ``spark.checkpoint.dir``; otherwise below ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get("spark.pagetide.storeDir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/pagetide"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pagetide"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the storage root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a reliable folder when the session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or storage_root(spark) + "/checkpoints")


class FileSystem:
    """Small metadata operations (exists, rename, markers) through Hadoop's FileSystem,
    so they use the same credentials and schemes as Spark's readers and writers."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """``path`` with scheme and host; without a scheme it is on the default file system, not on a local disk."""
        return str(self._fs(path).makeQualified(self._path(path)).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        parent = dst.rstrip("/").rsplit("/", 1)[0]
        self.mkdirs(parent)
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise IOError(f"could not rename {src} to {dst}")

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a hidden name, then rename it, so that it is never half-written.
        An older file is moved away first: a stop in between leaves none."""
        parent, name = path.rstrip("/").rsplit("/", 1)
        tmp = f"{parent}/.{name}.{uuid.uuid4().hex[:8]}.tmp"
        out = self._fs(tmp).create(self._path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        fs = self._fs(path)
        if fs.exists(self._path(path)):
            self.rename(path, f"{parent}/_replaced/{name}.{uuid.uuid4().hex[:8]}")
        self.rename(tmp, path)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def swap_in(spark: SparkSession, root: str, rel: str, staged: str | None) -> None:
    """Make ``staged`` visible at ``root/rel``; an existing ``root/rel`` is first moved
    to ``root/_replaced/<id>/rel``.  ``staged`` None just retires ``root/rel``."""
    fs = FileSystem(spark)
    target = f"{root}/{rel}"
    if fs.exists(target):
        fs.rename(target, f"{root}/_replaced/{uuid.uuid4().hex[:12]}/{rel}")
    if staged is not None and fs.exists(staged):
        fs.rename(staged, target)


def with_partition_columns(daily: DataFrame) -> DataFrame:
    """Adds zero-padded text year, month and day columns from ``date``."""
    return daily.withColumns({
        "year": F.lpad(F.year("date").cast("string"), 4, "0"),
        "month": F.lpad(F.month("date").cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth("date").cast("string"), 2, "0"),
    })


def stage_days(spark: SparkSession, daily: DataFrame, root: str,
               columns: tuple[str, ...] = SILVER_COLUMNS, *, file_per_day: bool = False) -> str:
    """Writes rows partitioned by day into a new staging folder below ``root`` and
    returns it.  Rows without a date belong to no day and stay out.

    Small days get one file and large days several, so that no task writes a huge day
    alone; with ``file_per_day`` each day is one file whatever its size.
    """
    staging = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    rows = with_partition_columns(daily.select(*columns).where("date is not null"))
    days = ("year", "month", "day")
    rows = rows.repartition(*days) if file_per_day else rows.hint("rebalance", *days)
    rows.write.mode("errorifexists").partitionBy(*days).parquet(staging)
    return staging


def month_dir(year: int, month: int) -> str:
    return f"year={year:04d}/month={month:02d}"


def day_dir(year: int, month: int, day: int) -> str:
    return f"{month_dir(year, month)}/day={day:02d}"


def _numbers(fs: FileSystem, path: str, key: str) -> list[int]:
    return sorted(int(n[len(key) + 1:]) for n in fs.list_names(path) if n.startswith(f"{key}="))


def current_months(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """The folder below ``root`` that holds each (year, month): its highest version, or
    the plain month folder.  Only directory names are read."""
    fs = FileSystem(spark)
    months = {(y, m): month_dir(y, m) for y in _numbers(fs, root, "year")
              for m in _numbers(fs, f"{root}/year={y:04d}", "month")}
    versions = f"{root}/_months"
    for y in _numbers(fs, versions, "year"):
        for m in _numbers(fs, f"{versions}/year={y:04d}", "month"):
            found = _numbers(fs, f"{versions}/{month_dir(y, m)}", "version")
            if found:
                months[y, m] = f"_months/{month_dir(y, m)}/version={found[-1]:06d}"
    return months


def create_store(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Writes ``rows`` (year, month, day, page_title, daily_views) as a new store at ``root``.
    Every row is kept as it is, repeated ones and those of impossible dates too."""
    parent, name = root.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    dated = rows.withColumn("date", date_from_parts(F.col("year"), F.col("month"), F.col("day")))
    (dated.select(*SILVER_COLUMNS, F.format_string("%04d", "year").alias("year"),
                  F.format_string("%02d", "month").alias("month"), F.format_string("%02d", "day").alias("day"))
     .hint("rebalance", "year", "month", "day").write.partitionBy("year", "month", "day").parquet(staging))
    FileSystem(spark).rename(staging, root)


def replace_month(spark: SparkSession, daily: DataFrame, root: str, year: int, month: int) -> None:
    """Replace one month of the silver store with ``daily`` (rows of that month only), one file per day.

    Days of the month missing from ``daily`` disappear; other months' files are not
    touched.  The month changes for readers in one rename.
    """
    fs = FileSystem(spark)
    staged = f"{stage_days(spark, daily, root, file_per_day=True)}/{month_dir(year, month)}"
    current = current_months(spark, root).get((year, month))
    target = f"{root}/{month_dir(year, month)}"
    if current:
        version = int(current.rpartition("version=")[2]) + 1 if "version=" in current else 1
        target = f"{root}/_months/{month_dir(year, month)}/version={version:06d}"
    if fs.exists(staged):
        fs.rename(staged, target)
    elif current:
        fs.mkdirs(target)


def replace_day(spark: SparkSession, daily: DataFrame, root: str, year: int, month: int, day: int,
                columns: tuple[str, ...] = SILVER_COLUMNS) -> None:
    """Replace one day of a day-partitioned store; every other day is untouched."""
    place_day(spark, root, stage_days(spark, daily, root, columns), year, month, day)


def place_day(spark: SparkSession, root: str, staging: str, year: int, month: int, day: int) -> None:
    """Swap one staged day into the store; without staged rows the day goes."""
    within = current_months(spark, root).get((year, month), month_dir(year, month))
    swap_in(spark, root, f"{within}/day={day:02d}", f"{staging}/{day_dir(year, month, day)}")


def write_days(spark: SparkSession, daily: DataFrame, root: str,
               columns: tuple[str, ...] = SILVER_COLUMNS) -> list[tuple[int, int, int]]:
    """Write (or replace) every day present in ``daily`` and return them; other days stay.

    All days are written in one job into a staging folder, then each day's
    directory is swapped into place by rename; a replaced day is moved into
    ``_replaced`` rather than deleted.  The number of days is bounded by the
    calendar, so listing them on the driver is cheap.
    """
    staging = stage_days(spark, daily, root, columns)
    days = list_days(spark, staging)
    for y, m, d in days:
        place_day(spark, root, staging, y, m, d)
    return days


def list_days(spark: SparkSession, root: str) -> list[tuple[int, int, int]]:
    """(year, month, day) of every day that the store at ``root`` holds,
    from directory listings only (bounded by the calendar, no data read)."""
    fs = FileSystem(spark)
    return sorted((y, m, d) for (y, m), path in current_months(spark, root).items()
                  for d in _numbers(fs, f"{root}/{path}", "day"))


def read_silver(spark: SparkSession, root: str, *, year: int | None = None, month: int | None = None,
                day: int | None = None) -> DataFrame:
    """The silver store with ``year``, ``month`` and ``day`` as integer partition columns.

    Given a year and month (and day), only that folder is listed and read.  A store, month or
    day without data has no rows.
    """
    fs = FileSystem(spark)
    months = current_months(spark, root)
    if year is not None and month is not None:
        months = {k: path for k, path in months.items() if k == (year, month)}
    last = "" if day is None else f"/day={day:02d}"
    paths = [f"{root}/{path}{last}" for path in months.values()
             if (fs.exists(f"{root}/{path}{last}") if last else _numbers(fs, f"{root}/{path}", "day"))]
    versions = [p for p in paths if "/_months/" in p[len(root):]]
    plain = [p for p in paths if p not in versions]
    parts = [spark.read.option("basePath", base).parquet(*found)
             for base, found in ((root, plain), (f"{root}/_months", versions)) if found]
    if not parts:
        return spark.createDataFrame([], "date date, page_title string, daily_views long, year int, month int, day int")
    parts = [p.drop("version") for p in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def publish(spark: SparkSession, df: DataFrame, target: str, *, single_file: bool = False,
            partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the new content of ``target``, replacing earlier output, and
    return a DataFrame reading it back (which also cuts the lineage).  With
    ``partition_by`` the output is laid out in ``column=value`` folders."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    fs = FileSystem(spark)
    if fs.exists(target):
        fs.rename(target, f"{parent}/_replaced/{name}.{uuid.uuid4().hex[:12]}")
    fs.rename(staging, target)
    return spark.read.parquet(target)
