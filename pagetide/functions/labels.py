"""Display labels for dashboard numbers, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format(value: Column, pattern: str) -> Column:
    # format_number with a DecimalFormat pattern rounds the exact binary value half-to-even.
    return F.call_function("format_number", value, F.lit(pattern))


def compact_number(value: Column) -> Column:
    """``N/A`` for NULL; ``x.xM`` from a million, ``x.xK`` from a thousand, else a
    whole number with thousands commas.  The unit is chosen before rounding, so
    999,999 reads ``1000.0K``; there is no billions unit."""
    magnitude = F.abs(value)
    return (F.when(value.isNull(), F.lit("N/A"))
            .when(magnitude >= 1_000_000, F.concat(_format(value / 1_000_000, "0.0"), F.lit("M")))
            .when(magnitude >= 1_000, F.concat(_format(value / 1_000, "0.0"), F.lit("K")))
            .otherwise(F.format_number(value, 0)))


def whole_number_label(value: Column) -> Column:
    """A score rounded half-to-even and written as a plain integer; zero is ``0``."""
    return F.bround(value, 0).try_cast("long").cast("string")


def thousands(value: Column) -> Column:
    """An integer with thousands commas."""
    return F.format_number(value, 0)


def value_with_compact(text: Column, value: Column) -> Column:
    """``text (compact(value))``, or ``N/A`` when either is missing."""
    return F.when(text.isNull() | value.isNull(), F.lit("N/A")).otherwise(
        F.concat(text, F.lit(" ("), compact_number(value), F.lit(")")))
