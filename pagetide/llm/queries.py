"""Corpus jobs over whole tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import language_id, toxicity, warc
from pagetide.llm.decontaminate import find_leaks
from pagetide.llm.i_match import compare_with_edits
from pagetide.llm.jaccard_join import link_similar
from pagetide.llm.mixing import mix_sources
from pagetide.llm.passage_dedup import remove_repeated_passages
from pagetide.llm.personal_data import as_list, find_personal_data
from pagetide.llm.source_audit import audit_sources
from pagetide.llm.substring_dedup import remove_repeated_substrings
from pagetide.llm.token_counts import count_tokens
from pagetide.sources.store import new_run_dir

TOKEN_LIMIT = 2048


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that a smaller doc_id has too."""
    return (remove_repeated_passages(_documents(spark, data_dir), size=13)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that start earlier in the corpus."""
    return (remove_repeated_substrings(_documents(spark, data_dir), size=100)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return (mix_sources(_documents(spark, data_dir, "doc_id", "source", "text"), weights=(1, 2, 3), most=3.0)
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a network that never saw the held-out fold."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    network = language_id.fit(docs.filter("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), network).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by links between texts that share 90% of their three-word shingles."""
    return link_similar(_documents(spark, data_dir), length=3, percent=90)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the word-level vocabulary in $TOKENIZER_DIR, and whether they exceed a context of 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (count_tokens(_documents(spark, data_dir), tokenizer, new_run_dir(spark, "token-counts"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, from labels outside the held-out fold."""
    docs = _documents(spark, data_dir).withColumn("held_out", language_id.held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~language_id.held_out(F.col("doc_id")))
    model = toxicity.fit(docs.filter("not held_out"), labels)
    return (toxicity.score(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document, compared with an edited form of it and with the next document."""
    return compare_with_edits(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to compressed WARC archives and lists the records read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = new_run_dir(spark, "warc")
    archives = warc.write_archives(pages, folder, dictionary=warc.train_dictionary(pages))
    return warc.read_archives(spark, archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the plainly written kinds."""
    plain = ("email", "ip", "card", "phone")
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found["kind"], lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(as_list(F.filter(found, lambda s: s["kind"].isin(*plain))), 256)
    return (find_personal_data(_documents(spark, data_dir))
            .select("doc_id", *map(count, plain), digest.alias("base_sha256"), as_list(found).alias("spans")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, how far it is from the others and which terms set it apart."""
    return audit_sources(_documents(spark, data_dir, "lang", "source", "text"))
