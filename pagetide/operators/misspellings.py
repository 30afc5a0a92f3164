"""Rare titles that are one typing mistake away from a popular one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holes(title: Column) -> Column:
    """What is left of a title when each of its characters is left out in turn, and when none is, as a
    hash together with the title's digits; with the place and character left out."""
    digits = F.regexp_replace(title, "[^0-9]", "")
    hole = lambda rest, at, letter: F.struct(F.xxhash64(rest, digits).alias("rest"), at.alias("at"), letter.alias("letter"))
    cut = lambda i: hole(F.concat(F.substring(title, F.lit(1), i - 1), F.substring(title, i + 1, F.length(title))), i, F.substring(title, i, F.lit(1)))
    return F.concat(F.array(hole(title, F.lit(0), F.lit(""))), F.transform(F.sequence(F.lit(1), F.length(title)), cut))


def misspelled_titles(totals: DataFrame, *, times: int = 100, least_length: int = 5) -> DataFrame:
    """(page_title, total_views, likely_title, likely_views) from (page_title, total_views), one row a title.

    A title is taken for a misspelling if adding, leaving out or replacing one character, or swapping
    two neighbours, gives a title with at least ``times`` its views.  Both have ``least_length``
    characters or more and the same digits in the same order, so that years aren't mixed up.  Of
    several such titles the most viewed counts.

    Two such titles have something in common once a character is left out of one or both, so
    they meet in an equi-join and no two titles are compared without need.  Titles without views are left out.
    """
    titles = totals.where((F.col("total_views") > 0) & (F.length("page_title") >= least_length))
    holes = titles.select("page_title", "total_views", F.explode(_holes(F.col("page_title"))).alias("hole")).select("page_title", "total_views", "hole.*")
    popular = holes.where(F.col("total_views") >= times).select("rest", F.col("page_title").alias("likely_title"), F.col("total_views").alias("likely_views"),
                                                              F.col("at").alias("likely_at"), F.col("letter").alias("likely_letter"))
    one_side = (F.col("at") == 0) != (F.col("likely_at") == 0)
    replaced = F.col("at") == F.col("likely_at")
    swapped = (F.abs(F.col("at") - F.col("likely_at")) == 1) & (F.col("letter") == F.col("likely_letter"))
    best = F.min(F.struct((-F.col("likely_views")).alias("less"), "likely_title")).alias("best")
    enough = F.col("likely_views") >= F.col("total_views").cast("decimal(20,0)") * times
    return (holes.join(popular, "rest").where(enough & (one_side | replaced | swapped)).groupBy("page_title", "total_views").agg(best)
            .select("page_title", "total_views", "best.likely_title", (-F.col("best.less")).alias("likely_views")))
