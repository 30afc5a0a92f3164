"""Lenient date reading for dashboard input that comes from outside producers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# YYYY-MM-DD, optionally followed by a space or T and HH:MM:SS.
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?$"


def parse_iso_date(text: Column) -> Column:
    """An ISO date or date-time string truncated to the day; NULL for other forms
    and for dates that do not exist (2026-02-30, 2026-13-01, ...)."""
    parts = [F.regexp_extract(text, _ISO_DATE, i).try_cast("int") for i in (1, 2, 3)]
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], zero, zero, zero).cast("date")


def to_date_column(col: Column, data_type: T.DataType) -> Column:
    """Coerce a column of any type to a date, NULL where it cannot be read."""
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    return parse_iso_date(col.cast("string"))
