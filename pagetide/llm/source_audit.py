"""How far the sources of a language differ from each other, and by which terms.

Counts are few compared with terms, so no measure is worked out term by term.  Terms with the
same counts form a cell, each cell's value is computed once, cells are ranked with the number
of terms they hold, and only cells near the top are turned back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir
from pagetide.workers import ship_package_code

# Letters stay, A to Z in lower case, as do all bytes of other alphabets; the rest separates terms.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()
COUNTS = "lang string, source string, term string, n long, docs long"
HELD = 500_000  # terms that a task counts before it passes them on
EXACT = "decimal(38,0)"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    def tables() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                                              pa.array(found.values(), pa.int64()), pa.array(map(docs[lang, source].get, terms), pa.int64())],
                                             names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    for batch in batches:
        for row in range(batch.num_rows):
            lang, source, text = (c[row].as_py() for c in batch.columns)
            words = text.translate(LETTERS).split()
            counts[lang, source].update(words)
            docs[lang, source].update(set(words))
            if row % 100 == 99 and sum(map(len, counts.values())) > HELD:
                yield from tables()
    yield from tables()


def _share(n: Column, size: Column, kept: Column) -> Column:
    """A term's smoothed share of a group's terms, in billionths."""
    part = lambda kind: F.call_function("div", (n + 1).cast(kind) * F.lit(10**9), F.greatest(size + kept, F.lit(1)).cast(kind))
    return F.when(n < 9 * 10**9, part("long")).otherwise(part("decimal(19,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language: the distances of all kept terms, summed.

    Most terms lack in most sources.  So the sum starts as if both sources lacked all terms, is
    corrected by each source's own counts, and then by the cells of terms that both have."""
    own, other = sizes.alias("own"), sizes.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size"))
    both = own.join(other, "lang").filter("source <> item")
    zero = F.lit(0).cast("long")
    value = lambda a, b: _distance(_share(a, F.col("size"), F.col("kept")), _share(b, F.col("item_size"), F.col("kept")))

    term = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source", "c.n").agg(F.count("*").alias("terms"))
    mine = both.join(term, ["lang", "source"]).select("lang", "source", "item", (F.col("terms") * (value(F.col("n"), zero) - value(zero, zero)).cast(EXACT)).alias("value"))
    theirs = (both.join(term.withColumnRenamed("source", "item"), ["lang", "item"])
              .select("lang", "source", "item", (F.col("terms") * (value(zero, F.col("n")) - value(zero, zero)).cast(EXACT)).alias("value")))

    vectors = kept.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    cells = (vectors.select("lang", "terms", "counts", F.explode("counts").alias("a")).select("lang", "terms", "a", F.explode("counts").alias("b"))
             .filter("a.source < b.source").groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), F.col("a.n").alias("n"), F.col("b.n").alias("m"))
             .agg(F.sum("terms").alias("terms")))
    n, m = F.col("n"), F.col("m")
    change = F.col("terms") * (value(n, m) - value(n, zero) - value(zero, m) + value(zero, zero)).cast(EXACT)
    turned = cells.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("m").alias("n"), F.col("n").alias("m"), "terms")
    shared = cells.unionByName(turned).join(both, ["lang", "source", "item"]).select("lang", "source", "item", change.alias("value"))

    start = both.select("lang", "source", "item", (F.col("kept") * value(zero, zero).cast(EXACT)).alias("value"))
    return start.unionByName(mine).unionByName(theirs).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))


def _top_terms(kept: DataFrame, sizes: DataFrame, langs: DataFrame, ranks: int) -> DataFrame:
    """(lang, source, item, value, rank) of the terms that a source uses more than its language does."""
    terms = kept.select("lang", "term", "total", F.explode("counts").alias("c")).select("lang", "c.source", "c.n", "total", "term")
    p = _share(F.col("n"), F.col("size"), F.col("kept"))
    q = _share(F.col("total"), F.col("lang_size"), F.col("kept"))
    cells = (terms.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("terms"))
             .join(sizes, ["lang", "source"]).join(langs.select("lang", "lang_size"), "lang").filter(p > q)
             .select("lang", "source", "n", "total", "terms", _distance(p, q).alias("value")))
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    top = cells.withColumn("place", F.rank().over(group)).filter(F.col("place") <= ranks)
    merged = (top.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"), F.collect_list(F.struct("n", "total")).alias("cells"))
              .withColumn("before", F.coalesce(F.sum("terms").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).filter(F.col("before") < ranks)
              .select("lang", "source", "value", "before", F.explode("cells").alias("c")).select("lang", "source", "value", "before", "c.n", "c.total"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    return (terms.join(merged, ["lang", "source", "n", "total"]).withColumn("place", place).filter(F.col("place") <= ranks)
            .select("lang", "source", F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).cast("int").alias("rank")).filter(F.col("rank") <= ranks))


def audit_sources(docs: DataFrame, *, least_docs: int = 3, ranks: int = 200,
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Ranks, for each source of each language, the other sources and the terms that set it apart.

    Terms are runs of letters in whole texts, A to Z in lower case; a language keeps those in at
    least ``least_docs`` of its documents.  With p and q a term's smoothed shares in two groups,
    in billionths, their distance is (p - q)^2 / q, rounded down.  Returns lang, source, part,
    item, value and rank (by falling value, then item).  Part ``pair`` has the summed distances from
    each other source; part ``term`` the ``ranks`` most telling terms that the source uses more often
    than the language as a whole.

    Null texts, languages and sources count as empty ones, and repeated rows each time.  Sources
    without terms take part.  Other columns are not read; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package_code()
    read = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = (read.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(_count, COUNTS)
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .filter(F.col("docs") >= least_docs).select("lang", "term", "total", "counts").checkpoint())
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_size"))
    of_source = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("size"))
    sizes = (read.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang.select("lang", "kept"), "lang", "left")
             .na.fill(0, ["size", "kept"]).checkpoint())

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(kept, sizes).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(_top_terms(kept, sizes, of_lang, ranks).withColumn("part", F.lit("term")).select(*columns)))
