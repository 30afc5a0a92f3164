"""A training corpus from raw documents: each stage works on what the one before it kept.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from the folder and returns
the mix.  Between stages the documents are written as Parquet and read again.

A doc_id may be null or occur more than once.  So the first stage numbers the rows, the
others tell documents apart by that number, and the mix leaves it out.  The stages hand
only id, text and source to the operators and keep all columns of a document together, so
further columns come through unchanged, whatever their names.  Null and empty texts go
with the first stage, very long ones are treated like any other, and an empty table gives an
empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.decontaminate import find_leaks
from pagetide.llm.jaccard_join import link_similar
from pagetide.llm.language_id import UNDETERMINED, fit, identify
from pagetide.llm.mixing import mix_sources, repeat_taken
from pagetide.llm.passage_dedup import remove_repeated_passages
from pagetide.sources.store import new_run_dir

CLEAR_LANGUAGE = 0.4
ROW_NUMBER = {"holds": "row number"}


def row_column(docs: DataFrame) -> str | None:
    """The column with row numbers.  It is known by its metadata, which Parquet keeps, not by its name."""
    return next((f.name for f in docs.schema if f.metadata == ROW_NUMBER), None)


def with_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number, in a column whose name is free."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=ROW_NUMBER))


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers.  New ones are written first, so that they stay the same if a task runs again."""
    if row_column(docs):
        return docs
    folder = new_run_dir(spark, "numbered")
    with_numbers(docs).write.parquet(folder)
    return spark.read.parquet(folder)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``id`` (the row number), the named columns, and ``document`` with all others."""
    row = row_column(docs)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in columns]
    return docs.select(*([F.col(row).alias("id")] if row else []), *columns, F.struct(*others).alias("document"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some changed."""
    held = set(rows.schema["document"].dataType.names)
    column = lambda f: changed.get(f.name, F.col("document")[f.name] if f.name in held else F.col(f.name)).alias(f.name, metadata=f.metadata)
    return rows.select(*map(column, docs.schema))


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Numbers the rows and drops documents without letters, or in which no language stands out.

    If no document says its language, there is nothing to learn languages from, and all
    documents with letters stay."""
    network = fit(docs)
    if network is None:
        return with_numbers(docs.filter(F.col("text").rlike(r"\p{L}")))
    found = identify(packed(docs, "text", "lang"), network).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= CLEAR_LANGUAGE))
    return with_numbers(unpacked(found, docs, lang=F.coalesce("lang", "lang_pred")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id, a null id
    last, and of rows that share this id the first."""
    docs = numbered(spark, docs)
    row = row_column(docs)
    ids = docs.select(F.col(row).alias("id"), "doc_id")
    groups = link_similar(docs.select(F.col(row).alias("id"), "text"), length=5, percent=80, id_col="id").select("id", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id")
    first = groups.join(ids, "id").groupBy("component_id").agg(F.min(order)["id"].alias(row)).select(row)
    return docs.join(first, row, "left_semi").select(*[docs[f"`{c}`"] for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier row has; others keep their layout."""
    docs = numbered(spark, docs)
    cut = remove_repeated_passages(packed(docs, "text"), size=50, id_col="id")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return unpacked(cut.filter("n_removed = 0 or kept <> ''"), docs, text=text, n_chars=F.length(text).cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs = numbered(spark, docs)
    row = row_column(docs)
    leaks = find_leaks(docs.select(F.col(row).alias("id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="id")
    return docs.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources reach their weights.  Adds ``copies``, how
    often the mix has the document, unless the documents have such a column themselves."""
    docs = numbered(spark, docs)
    taken = repeat_taken(mix_sources(packed(docs, "text", "source"), id_col="id"))
    returned = docs.drop(row_column(docs))
    return unpacked(taken, returned if "copies" in docs.columns else returned.withColumn("copies", F.lit(0).cast("long")))


STAGES = [
    ("language", keep_clear_languages),
    ("near_copies", keep_one_of_similar),
    ("passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the mix."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
