"""Selection of English article traffic from landed dump lines.

A line is kept when its project is exactly ``en`` or ``en.m`` and its title is
present, non-empty and outside the excluded namespaces (case-sensitive prefix
match, titles compared verbatim).  Each predicate is a plain column expression,
so Catalyst fuses it into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide import settings
from pagetide.functions.parsing import date_from_path, parse_views, path_part


def is_english(domains: Sequence[str] = settings.ENGLISH_DOMAINS) -> Column:
    return F.col("domain_code").isin(*domains)


def has_title() -> Column:
    return F.col("page_title").isNotNull() & (F.col("page_title") != "")


def has_excluded_prefix(prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES, column: str = "page_title") -> Column:
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | F.col(column).startswith(prefix)
    return cond


def is_kept(domains: Sequence[str] = settings.ENGLISH_DOMAINS,
            prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> Column:
    """True for lines that feed the English article totals (never NULL)."""
    return is_english(domains) & has_title() & ~has_excluded_prefix(prefixes)


def filter_reason(domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                  prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> Column:
    """The first filter a line fails, or ``kept``."""
    return (F.when(~F.coalesce(is_english(domains), F.lit(False)), F.lit("other_domain"))
            .when(~has_title(), F.lit("no_title"))
            .when(has_excluded_prefix(prefixes), F.lit("excluded_prefix"))
            .otherwise(F.lit("kept")))


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Adds ``date`` (from the file path) and ``views`` (count as a 64-bit integer or NULL)."""
    return lines.withColumns({"date": date_from_path("file_path"), "views": parse_views("count_views")})


def english_articles(lines: DataFrame, domains: Sequence[str] = settings.ENGLISH_DOMAINS,
                     prefixes: Sequence[str] = settings.EXCLUDED_PREFIXES) -> DataFrame:
    """Kept lines with ``date`` and ``views``."""
    return with_line_fields(lines.where(is_kept(domains, prefixes)))


def month_lines(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Lines whose path has year=Y and month=M, under any root and with or without leading zeros.

    The parsed parts decide.  The plain text tests follow from them and reach the
    Parquet scan, where they spare most other lines the parsing.
    """
    path = F.col("file_path")
    return lines.where(path.contains("year=") & path.contains(str(year)) & path.contains(str(month))
                       & (path_part("file_path", "year") == year) & (path_part("file_path", "month") == month))


def day_lines(lines: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """Lines whose path has year=Y, month=M and day=D (see ``month_lines``)."""
    return month_lines(lines, year, month).where(path_part("file_path", "day") == day)


# Equivalent DuckDB SQL for landed lines with their parsed fields and the kept flag.
LINES_SQL = r"""
SELECT file_path, domain_code, page_title, count_views, response_size, landed_at,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)year=([0-9]+)(?:/|$)', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)month=([0-9]+)(?:/|$)', 1) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)day=([0-9]+)(?:/|$)', 1) AS INTEGER) AS day,
       TRY_CAST(printf('%04d-%02d-%02d',
                TRY_CAST(regexp_extract(file_path, '(?:^|/)year=([0-9]+)(?:/|$)', 1) AS INTEGER),
                TRY_CAST(regexp_extract(file_path, '(?:^|/)month=([0-9]+)(?:/|$)', 1) AS INTEGER),
                TRY_CAST(regexp_extract(file_path, '(?:^|/)day=([0-9]+)(?:/|$)', 1) AS INTEGER)) AS DATE) AS date,
       TRY_CAST(regexp_extract(count_views, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS views,
       CAST(strptime(regexp_extract(file_path, 'pageviews-([0-9]{8}-[0-9]{2})[0-9]{4}\.gz', 1), '%Y%m%d-%H')
            AS TIMESTAMP) AS hour,
       coalesce(page_title <> ''
                AND NOT (starts_with(page_title, 'Special:') OR starts_with(page_title, 'File:')
                         OR starts_with(page_title, 'Category:') OR starts_with(page_title, 'User:')
                         OR starts_with(page_title, 'Talk:') OR starts_with(page_title, 'Wikipedia:')
                         OR starts_with(page_title, 'Help:') OR starts_with(page_title, '-')
                         OR starts_with(page_title, 'Portal:') OR starts_with(page_title, 'Draft:')
                         OR starts_with(page_title, 'Main_Page')), false) AS has_article_title,
       has_article_title AND coalesce(domain_code IN ('en', 'en.m'), false) AS kept
FROM dump_lines
"""
