"""Row numbers within groups that never put a whole group in one task.

``Window.partitionBy(group)`` sorts each group inside a single task, so one hot
group (a date holding a third of all rows) becomes one straggler.  Here rows
are range-partitioned on (group, order keys): Spark samples the keys and cuts a
hot group into several partitions.  Each partition is sorted and numbered
locally with ``monotonically_increasing_id`` (partition index in the high bits,
position in the low bits); a small table of (partition, group) counts, at most
partitions + groups rows, gives each piece the number of rows of its group in
earlier partitions, and is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.sources.store import new_run_dir

_ID, _PID, _FIRST, _BEFORE = "__rank_id", "__rank_part", "__rank_first", "__rank_before"


def split_row_number(df: DataFrame, group: str, order: list[Column], name: str,
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based row number of each row within its ``group`` in
    ``order`` (as ``row_number() OVER (PARTITION BY group ORDER BY order)``).

    The numbered rows are written once, as a table in the shared store, before they
    are used twice: range bounds come from a sample whose input order is not fixed,
    so recomputing them could move rows between partitions.  Reading the table keeps
    the offsets and the rows in step, even when an executor is lost.  Calling this
    runs the range shuffle.
    """
    spark = df.sparkSession
    n = partitions or spark.conf.get("spark.sql.shuffle.partitions")
    keys = [F.col(group).asc(), *order]
    numbered = (df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
                .withColumn(_ID, F.monotonically_increasing_id())
                .withColumn(_PID, F.shiftright(F.col(_ID), 33)))
    table = new_run_dir(spark, "daily_ranks")
    numbered.write.parquet(table)
    numbered = spark.read.schema(numbered.schema).parquet(table)
    pieces = numbered.groupBy(_PID, group).agg(F.min(_ID).alias(_FIRST), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(F.col(_PID).alias("__o_part"), F.col(group).alias("__o_group"), _FIRST,
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_BEFORE))
    # One row per (partition, group) piece: at most partitions + groups rows.  The
    # group key may be NULL (a NULL group is a group too), hence the null-safe match.
    cond = (F.col(_PID) == F.col("__o_part")) & F.col(group).eqNullSafe(F.col("__o_group"))
    ranked = numbered.join(F.broadcast(offsets), cond)
    return (ranked.withColumn(name, (F.col(_ID) - F.col(_FIRST) + F.col(_BEFORE) + 1).cast("int"))
            .drop(_ID, _PID, _FIRST, _BEFORE, "__o_part", "__o_group"))
