"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node sends its larger neighbours,
    then its smaller ones, to the smallest neighbour it has.  The number of rounds grows
    with the logarithm of the longest path.  Neighbours are never gathered in one place:
    minima are aggregated and joined back, and each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    current = tidy(edges).checkpoint()
    before = None
    while (now := state(current)) != before:
        before = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = tidy(smaller.unionByName(least.select("a", F.col("root").alias("b")))).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
