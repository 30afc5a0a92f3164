"""The dashboard serving form: any table with a title, views and a date becomes
typed rows with previous views, change, trend score and daily ranks.

Required columns are ``page_title``, ``daily_views`` and ``date`` (or all of
``year``, ``month``, ``day``).  Existing ``prev_day_views``, ``rank_volume`` and
``rank_trending`` columns are kept; ``abs_change`` and ``trend_score`` are always
recomputed; unknown columns pass through.  The schema is inspected on the driver
and the plan built from it; no data is read to decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.functions.dates import to_date_column
from pagetide.functions.parsing import date_from_parts
from pagetide.operators.trends import abs_change, score_key, trend_score, with_daily_ranks, with_previous_views

SERVING_DERIVED = ("prev_day_views", "abs_change", "trend_score", "rank_volume", "rank_trending")


def missing_columns(columns: Sequence[str]) -> list[str]:
    """Names a serving input lacks, sorted; empty when it conforms."""
    cols = set(columns)
    missing = [c for c in ("page_title", "daily_views") if c not in cols]
    if "date" not in cols and not {"year", "month", "day"} <= cols:
        missing.append("date")
    return sorted(missing)


def validate_serving_input(df: DataFrame) -> None:
    missing = missing_columns(df.columns)
    if missing:
        raise ValueError(f"serving input lacks required columns: {', '.join(missing)}")


def _views_column(df: DataFrame) -> Column:
    """Views as numbers: integral input stays long, anything else becomes double;
    NULL, NaN and unreadable values become 0."""
    dt = df.schema["daily_views"].dataType
    v = F.col("daily_views")
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(v.cast("long"), F.lit(0).cast("long"))
    as_double = v.try_cast("double") if isinstance(dt, T.StringType) else v.cast("double")
    return F.when(as_double.isNull() | F.isnan(as_double), F.lit(0.0)).otherwise(as_double)


def _date_column(df: DataFrame) -> Column:
    if "date" in df.columns:
        return to_date_column(F.col("date"), df.schema["date"].dataType)
    return date_from_parts(*(F.col(c).try_cast("int") for c in ("year", "month", "day")))


def normalize_serving(df: DataFrame, *, tie_columns: Sequence[str] | None = None,
                      split_days: bool = False) -> DataFrame:
    """Coerce ``df`` into the serving form.

    ``prev_day_views`` is derived as the previous row of the same title ordered by
    date, then views ascending, then ``tie_columns`` (default: ``feed`` and ``note``
    when present).  Rows without a date or title are dropped; repeated rows stay.
    ``split_days`` computes the daily ranks without one task per date (for large
    inputs such as all stored totals; see ``operators.ranking``).
    """
    validate_serving_input(df)
    if tie_columns is None:
        tie_columns = [c for c in ("feed", "note") if c in df.columns]
    views_type = "long" if isinstance(df.schema["daily_views"].dataType,
                                      (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) else "double"
    out = df.withColumns({"page_title": F.col("page_title").cast("string"),
                          "date": _date_column(df), "daily_views": _views_column(df)})
    out = out.where(F.col("date").isNotNull() & F.col("page_title").isNotNull())
    ties = [F.col(c).asc_nulls_last() for c in tie_columns]
    if "prev_day_views" in df.columns:
        previous = F.col("prev_day_views").try_cast(views_type)
        out = out.withColumn("prev_day_views", F.when(~F.isnan(previous), previous))  # NaN would rank above every score
    else:
        out = with_previous_views(out, [F.col("date").asc(), F.col("daily_views").asc(), *ties])
    out = out.withColumns({"abs_change": abs_change(), "trend_score": trend_score()})
    # Verbatim repeats tie on every key but get different previous values; ranking
    # those last, and deriving the volume rank after the trending rank, keeps both
    # ranks deterministic and consistently paired.
    last = F.col("prev_day_views").asc_nulls_first()
    if "rank_trending" not in df.columns:
        out = with_daily_ranks(out, {"rank_trending": [score_key().desc_nulls_last(), F.col("daily_views").desc(),
                                                       F.col("page_title").asc(), *ties, last]},
                               split_days=split_days)
    if "rank_volume" not in df.columns:
        out = with_daily_ranks(out, {"rank_volume": [F.col("daily_views").desc(), F.col("page_title").asc(),
                                                     *ties, last, F.col("rank_trending").asc()]},
                               split_days=split_days)
        order = [c for c in out.columns if c != "rank_volume"]
        at = order.index("rank_trending")
        out = out.select(*order[:at], "rank_volume", *order[at:])
    return out
