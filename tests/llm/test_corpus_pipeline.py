"""Stages of the corpus pipeline on odd tables.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_if_no_language_is_known(spark):
    rows = [(1, "plain words", None, "a", 11), (2, "12 !?", None, "a", 5), (3, None, None, "a", 0), (4, "été", None, "b", 3)]
    kept = corpus_pipeline.keep_clear_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.text, r.lang) for r in kept.collect()) == [(1, "plain words", None), (4, "été", None)]


def test_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=80: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.getrandbits(24):x}" for _ in range(n))
    copied, leaked, other, passage, twice = text(), text(), text(), text(60), text()
    texts = [(None, text()), (None, text()), (7, twice), (7, twice), (7, text()), (9, copied), (8, copied + " end"), (None, copied),
             (None, f"{text()} {leaked}"), (11, f"{text()} {other}"), (11, text()), (None, f"{text(200)} {passage}"), (None, f"{text(200)} {passage}")]
    docs = spark.createDataFrame([(i, t, None, "a", len(t)) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(str((r.doc_id, r.text)) for r in kept) == sorted(str(x) for i, x in enumerate(texts) if i not in (3, 5, 7))

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, other)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*docs.columns, "copies"]
    got = [(r.doc_id, r.text) for r in mix.collect()]
    whole = [texts[i] for i in (0, 1, 2, 4, 6, 10)]
    assert all(got.count(x) == 1 for x in whole) and len(got) == len(whole) + 2
    assert sum(passage in t for _, t in got) == 1 and not any(leaked in t or other in t for _, t in got)


def test_further_columns_come_through_unchanged(spark, tmp_path):
    rng = random.Random(7)
    names = ["score", "size", "copies", "copy", "kept", "target", "_row", "id", "document", "lang_pred", "component_id", "n_words", "a.b", "taken"]
    text = lambda i: " ".join(f"w{rng.getrandbits(20):x}" for _ in range(60 + i))
    rows = [(i, text(i), "xa" if i % 2 else None, "a", 0, *[f"{n} {i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", `{n}` string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text(0))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    got = mix.collect()
    assert mix.columns == docs.columns and {r.doc_id for r in got} == set(range(30))
    assert all(r[5:] == rows[r.doc_id][5:] and r.text == rows[r.doc_id][1] for r in got)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
