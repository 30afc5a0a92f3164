"""Mixing text sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 1 << 30
FEW_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(id_col: Column, seed: int | Column) -> Column:
    """A number from 0 to 1 that depends on the id and the seed only."""
    return F.pmod(F.xxhash64(id_col, seed if isinstance(seed, Column) else F.lit(seed)), F.lit(DRAWS)) / F.lit(DRAWS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share the
    whole size.  No target exceeds ``most`` times its source; what is cut off goes
    to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_weight = F.array(*[F.lit(float(w)) for w in weights])
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(by_weight, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
              .withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    # Sources fill up in the order of cap / weight.  The level at which the first source
    # stays below its cap is what all sources below theirs get per unit of weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    levels = totals.withColumns({
        "place": F.row_number().over(filling),
        "level": (F.sum("source_size").over(Window.partitionBy())
                  - F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
    })
    open_ = F.when(F.col("cap") >= F.col("level") * F.col("weight") * (1 - 1e-12), F.col("place"))
    level = F.min_by("level", open_).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seeds: int = 64,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Adds to each document how often a mix with the target weights takes it.

    A source's rate is its target over its size in words.  Each document is taken
    floor(rate) times, and once more if a draw seeded by its id falls below the
    rate's fraction.  Of ``seeds`` seeds, every source uses the one whose draws come
    nearest to its target, so reruns agree and small sources don't stray far.

    Returns all columns with size, source_size, target, copies and taken (words,
    repeats counted); input columns of these names are replaced.  A null or empty text
    has size 0, a null source is a source of its own, rows with one id share a draw,
    and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    targets = source_targets(sizes, weights, most).withColumn("rate", rate).withColumn("part", F.col("rate") - F.floor("rate")).checkpoint()

    # Rows of few sources go to every task; then no text has to meet the others of its source.
    beside = F.broadcast if targets.count() <= FEW_SOURCES else lambda rows: rows
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    drawn = (sizes.alias("s").join(beside(targets).alias("t"), same).groupBy("t.source")
             .agg(F.max(F.col("part") * F.col("source_size")).alias("wanted"),
                  *[F.sum(F.when(_draw(F.col("id"), i) < F.col("part"), F.col("size")).otherwise(0)).alias(f"by_{i}") for i in range(seeds)]))
    misses = F.array(*[F.struct(F.abs(F.col(f"by_{i}") - F.col("wanted")).alias("miss"), F.lit(i).alias("seed")) for i in range(seeds)])
    chosen = drawn.select("source", F.array_min(misses)["seed"].alias("seed"))
    rates = (targets.alias("t").join(chosen.alias("s"), same)
             .select(F.col("t.source").alias("_source"), "source_size", "target", "rate", "part", "seed"))

    new = ("size", "source_size", "target", "copies", "taken")
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in new]
    copies = (F.floor("rate") + (_draw(F.col(f"d.`{id_col}`"), F.col("seed")) < F.col("part")).cast("long")).alias("copies")
    return (docs.alias("d").join(beside(rates), F.col(f"d.`{source_col}`").eqNullSafe(F.col("_source")))
            .select(*kept, word_count(F.col(f"d.`{text_col}`")).alias("size"), rates["source_size"], rates["target"], copies)
            .withColumn("taken", F.col("copies") * F.col("size")))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says."""
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy")
