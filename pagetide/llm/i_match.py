"""I-Match fingerprints with randomised lexicons, in DataFrame operations only.

The lexicon holds the terms within a band of inverse document frequency.  Random subsets
of it are drawn by hashing, and a fingerprint has one part for each subset: an
order-free hash of the distinct terms that the document has in it.  A part changes only
if an edit touches its subset, so similar texts keep many parts.  Subsets shrink by
quarters.  A document uses the two sizes at which it has about one term in each subset, so
documents share a size even if one has several times the terms of the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir

SUBSETS = 12
STEP = 2  # each size of subsets is 1 / 2 ** STEP of the one before
LAST_ID = 2**63 - 1


def terms(text: Column) -> Column:
    """Distinct lower-cased runs of letters and digits."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def band_lexicon(docs: DataFrame, text_col: str, lowest: float, highest: float) -> DataFrame:
    """Hashes of the terms whose inverse document frequency, ln(documents / documents with it),
    lies in the band.  A document has few hundred distinct terms, so no more than a few hundred
    times e ** highest terms qualify, however large the corpus."""
    total = docs.count()
    counts = (docs.select(F.explode(terms(F.col(text_col))).alias("term")).filter("term <> ''")
              .select(F.xxhash64("term").alias("term")).groupBy("term").count())
    return counts.filter(F.col("count").between(total * math.exp(-highest), total * math.exp(-lowest))).select("term").checkpoint()


def following(ids: DataFrame) -> DataFrame:
    """(id, next) for each distinct id of ``ids``; the last is followed by the first.

    Ids are sorted by ranges, and only each range's first id is compared across them."""
    placed = ids.select("id").distinct().repartitionByRange("id").withColumn("range", F.spark_partition_id()).checkpoint()
    firsts = placed.groupBy("range").agg(F.min("id").alias("start"))
    after = firsts.select("range", F.coalesce(F.lead("start").over(Window.orderBy("range")), F.min("start").over(Window.partitionBy())).alias("after"))
    own = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return placed.withColumn("own", own).join(after, "range").select("id", F.coalesce("own", "after").alias("next"))


def _parts(term: Column, level: Column, present: Column) -> list[Column]:
    """Aggregates: for the sizes ``level`` and ``level + STEP``, a hash of the terms in each subset."""
    out = []
    for step in (0, STEP):
        size = F.call_function("shiftleft", F.lit(1).cast("long"), (level + step).cast("int"))
        for i in range(SUBSETS):
            draw = F.xxhash64(F.lit(i), term)
            inside = F.shiftrightunsigned(draw, 20).bitwiseAND(size - 1) == 0
            out.append(F.bit_xor(F.when(present & inside, draw)))
    return out


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among those that either fingerprint has, at a size both use.

    Fingerprints are structs of level, parts and whole, the hash of the text, which decides
    where neither has a part."""
    half = lambda x, upper: F.slice(x["parts"], SUBSETS + 1 if upper else 1, SUBSETS)
    equal = lambda x, y: F.zip_with(x, y, lambda p, q: F.when(p.isNotNull() | q.isNotNull(), p.eqNullSafe(q)))
    parts = (F.when(a["level"] == b["level"], equal(a["parts"], b["parts"]))
             .when(a["level"] + STEP == b["level"], equal(half(a, True), half(b, False)))
             .when(a["level"] == b["level"] + STEP, equal(half(a, False), half(b, True))))
    used, same = F.size(F.filter(parts, lambda p: p.isNotNull())), F.size(F.filter(parts, lambda p: p))
    return (F.when(a["whole"] == b["whole"], 1.0).when(parts.isNull() | (used == 0), 0.0).otherwise(same / F.greatest(used, F.lit(1))))


def as_text(x: Column) -> Column:
    """Level and parts in hexadecimal; a text without lexicon terms shows its own hash."""
    empty = F.size(F.filter(x["parts"], lambda p: p.isNotNull())) == 0
    return F.when(empty, F.concat(F.lit("text:"), F.hex(x["whole"]))).otherwise(
        F.concat(x["level"].cast("string"), F.lit(":"), F.array_join(F.transform(x["parts"], lambda p: F.coalesce(F.hex(p), F.lit("-"))), ".")))


def compare_with_edits(docs: DataFrame, *, share: int = 4, lowest: float = 1.6, highest: float = 6.9,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited form, and how alike they and the next text are.

    The edit replaces the last 1/``share`` of the code points by as many from the start of the
    next document by id (the first, for the last).  Returns the id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.

    A null text is empty.  A null id comes after all others.  Rows that share an id are
    fingerprinted one by one, and the smallest text stands for them where they are the next
    document.  Other columns are not read; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lexicon = band_lexicon(texts, "text", lowest, highest)
    order = following(texts.select("id"))
    # What each document lends to the one before it.
    lengths = texts.groupBy("id").agg(F.max(F.length("text")).alias("n"))
    lent = (order.join(lengths, "id").select(F.col("next").alias("id"), F.col("id").alias("before"), F.floor(F.col("n") / share).cast("int").alias("most"))
            .join(texts, "id").select("before", F.substring(F.col("text"), F.lit(1), F.col("most")).alias("lent"), F.col("id").alias("next"))
            .groupBy("before").agg(F.min("lent").alias("lent"), F.min("next").alias("next")))
    n, cut = F.length("text"), F.floor(F.length("text") / share).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("lent"), F.lit(1), cut))
    both = texts.join(lent, texts["id"] == lent["before"]).select("id", "next", "text", edited.alias("edited"))

    level = lambda t: (F.floor(F.log2(F.greatest(F.size(t), F.lit(1))) / STEP) * STEP).cast("int")
    words = both.select("id", F.xxhash64("text").alias("whole"), terms(F.col("text")).alias("a"), terms(F.col("edited")).alias("b"))
    rows = (words.select("id", "whole", level(F.col("a")).alias("level_a"), level(F.col("b")).alias("level_b"),
                         F.explode(F.array(F.struct(F.lit(True).alias("own"), F.col("a").alias("terms")), F.struct(F.lit(False).alias("own"), F.col("b").alias("terms")))).alias("side"))
            .select("id", "whole", "level_a", "level_b", "side.own", F.explode("side.terms").alias("term"))
            .withColumn("term", F.xxhash64("term")).join(F.broadcast(lexicon), "term"))
    own = _parts(F.col("term"), F.col("level_a"), F.col("own"))
    other = _parts(F.col("term"), F.col("level_b"), ~F.col("own"))
    hashed = rows.groupBy("id", "whole").agg(*[c.alias(f"a{i}") for i, c in enumerate(own)], *[c.alias(f"b{i}") for i, c in enumerate(other)])

    facts = both.select("id", "next", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("text").alias("whole"),
                        F.xxhash64("edited").alias("whole_b"), level(terms(F.col("text"))).alias("level_a"), level(terms(F.col("edited"))).alias("level_b"))
    side = lambda s, whole: F.struct(F.col(f"level_{s}").alias("level"), F.array(*[F.col(f"{s}{i}") for i in range(2 * SUBSETS)]).alias("parts"), F.col(whole).alias("whole"))
    prints = (facts.join(hashed, ["id", "whole"], "left").select("id", "next", "n_chars", "edited_sha256", side("a", "whole").alias("a"), side("b", "whole_b").alias("b"))
              .checkpoint())
    nexts = prints.groupBy(F.col("id").alias("next")).agg(F.min("a").alias("c"))
    return (prints.join(nexts, "next")
            .select(F.when(F.col("id") < LAST_ID, F.col("id")).alias(id_col), "n_chars", "edited_sha256", as_text(F.col("a")).alias("fingerprint"), as_text(F.col("b")).alias("edited_fingerprint"),
                    likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("c")).alias("near_next")))
