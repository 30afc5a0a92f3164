"""Approximate summaries for long spans: distinct counts, quantiles and heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-
Khanna) are built-in aggregates with partial merges, so they never gather a
group into one task.  Heavy hitters are looked for among hash buckets of titles
first, so that only titles of heavy buckets are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_day(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(date, approx_articles): estimated distinct titles per date."""
    return kept.groupBy("date").agg(
        F.approx_count_distinct("page_title", rsd).cast("double").alias("approx_articles"))


def daily_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: row count and approximate p50, p90, p99 of ``daily_views``.

    Each reported value is one of the date's values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = daily.where(F.col("daily_views").isNotNull())
    q = F.percentile_approx("daily_views", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("date").agg(F.count(F.lit(1)).alias("titles"), q.alias("q"))
            .select("date", "titles", *(F.col("q")[i].cast("double").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99")))))


def heavy_hitters(weighted: DataFrame, share: float, buckets: int = 1 << 16) -> DataFrame:
    """(page_title, views): every title whose share of total views is at least ``share``,
    with its exact views.

    Titles are hashed into ``buckets``, whose sums combine map-side to one number each.
    A title can't have more views than its bucket's positive views, so only titles of
    buckets that reach the share are counted one by one.  At most ``buckets`` rows, a
    fixed number, are gathered on the driver and broadcast back.  An empty table, or a
    total that isn't positive, gives no rows; a sum beyond 64 bits is left out.
    """
    spark = weighted.sparkSession
    bucket = F.pmod(F.xxhash64("page_title"), F.lit(buckets)).cast("int")
    weight = F.col("weight").cast("double")
    sums = (weighted.groupBy(bucket.alias("bucket"))
            .agg(F.sum(weight).alias("net"), F.sum(F.greatest(weight, F.lit(0.0))).alias("positive")).collect())
    least = share * sum(r.net or 0.0 for r in sums)
    if least <= 0:
        return spark.createDataFrame([], "page_title string, views bigint")
    # Sums of doubles may be off in the last digits, so equality gets a little room.
    least *= 1 - 1e-9
    heavy = spark.createDataFrame([(r.bucket,) for r in sums if (r.positive or 0.0) >= least], "bucket int")
    return (weighted.withColumn("bucket", bucket).join(F.broadcast(heavy), "bucket", "left_semi")
            .groupBy("page_title").agg(F.try_sum("weight").alias("views")).where(F.col("views") >= least))
