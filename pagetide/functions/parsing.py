"""Parsing of raw dump fields and landed file paths, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A view count is a 64-bit integer with optional surrounding white space,
# one sign and leading zeros; decimals, exponents and hex are rejected.
_VIEWS_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Hourly dump file name: pageviews-YYYYMMDD-HH0000.gz
_FILE_HOUR_PATTERN = r"pageviews-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})[0-9]{4}\.gz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_views(count_views: str | Column = "count_views") -> Column:
    """``count_views`` text as a 64-bit integer, NULL when it is not one.

    Out-of-range values become NULL instead of failing the job.
    """
    return F.regexp_extract(_col(count_views), _VIEWS_PATTERN, 1).try_cast("long")


def path_part(file_path: str | Column, key: str) -> Column:
    """Integer value of a ``key=NN`` directory in a landed file path, else NULL."""
    return F.regexp_extract(_col(file_path), rf"(?:^|/){key}=([0-9]+)(?:/|$)", 1).try_cast("int")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts; NULL when any part is NULL or the date does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def date_from_path(file_path: str | Column = "file_path") -> Column:
    """The traffic date encoded by the year=, month= and day= directories of a path."""
    return date_from_parts(path_part(file_path, "year"), path_part(file_path, "month"),
                           path_part(file_path, "day"))


def file_hour(file_path: str | Column = "file_path") -> Column:
    """The UTC hour named by ``pageviews-YYYYMMDD-HH0000.gz``, as a timestamp.

    Built from epoch seconds so that it does not depend on the session time zone.
    """
    fp = _col(file_path)
    parts = [F.regexp_extract(fp, _FILE_HOUR_PATTERN, i).try_cast("int") for i in range(1, 5)]
    day = date_from_parts(parts[0], parts[1], parts[2])
    hour = parts[3]
    seconds = F.unix_date(day).cast("long") * 86400 + hour.cast("long") * 3600
    return F.when(hour.between(0, 23), F.timestamp_seconds(seconds))


def hour_path(hour: str | Column, prefix: str = "bronze/") -> Column:
    """The landed path ``bronze/year=YYYY/month=MM/day=DD/pageviews-YYYYMMDD-HH0000.gz`` of an hour."""
    h = _col(hour)
    seconds = F.unix_seconds(h)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    hh = F.lpad(F.floor((seconds % 86400) / 3600).cast("string"), 2, "0")
    y = F.lpad(F.year(day).cast("string"), 4, "0")
    m = F.lpad(F.month(day).cast("string"), 2, "0")
    d = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    return F.concat(F.lit(prefix), F.lit("year="), y, F.lit("/month="), m, F.lit("/day="), d,
                    F.lit("/pageviews-"), y, m, d, F.lit("-"), hh, F.lit("0000.gz"))

