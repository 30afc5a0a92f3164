"""Corpus operators on small made-up rows, odd ones included, against direct computations."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import i_match, language_id, toxicity, warc
from pagetide.llm.decontaminate import ItemIndex, find_leaks
from pagetide.llm.mixing import mix_sources, repeat_taken
from pagetide.llm.token_counts import count_tokens

SYLLABLES = {"xa": "tion the ing and er of re".split(), "xb": "ung der ein sch ich und zu".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(1)
    sources = {"a": 300, "b": 20, "c": 300, None: 80}
    rows = [(i, s, "w " * rng.randint(0, 40), "old") for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(None, "a", None, "old"), (5, "a", "w w", "old"), (5, "a", "w w", "old")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string, target string"))
    got = mixed.collect()
    assert len(got) == len(rows) and repeat_taken(mixed).count() == sum(r.copies for r in got)
    size, taken, target = {}, {}, {}
    for r in got:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    # Direct resharing: cut targets at three times the size until none is above.
    weight, full, total = {"a": 1, "b": 2, "c": 3, None: 1}, {}, sum(size.values())
    while True:
        rest = [s for s in size if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > 3 * size[s]]
        if not over:
            break
        full |= {s: 3 * size[s] for s in over}
    wanted = full | {s: level * weight[s] for s in rest}
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) < 0.05 * wanted[s] for s in size)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, got))
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, lang := rng.choice(["xa", "xb"]), prose(rng, lang, rng.randint(3, 90)), "old") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    network = language_id.fit(docs.filter("doc_id < 200"))
    got = language_id.identify(docs.filter("doc_id >= 200"), network).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 95 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None, None), (2, None, ""), (3, None, "12 !?"), (4, None, "the " * 50_000)], "doc_id long, lang string, text string")
    assert [r.lang_pred for r in language_id.identify(odd, network).orderBy("doc_id").collect()] == ["und", "und", "und", "xa"]
    assert language_id.fit(odd) is None and language_id.identify(odd, None).count() == 4


def test_toxicity_learns_terms_and_catches_misspellings(spark):
    """Insults and texts are made up for the test."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words, bad = prose(rng, "xa", 60).split(), i % 5 == 0
        for _ in range(3 if bad else 0):
            words[rng.randrange(60)] = rng.choice(["blorgface", "snarkwit", "grumblehead"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs.filter("doc_id < 400"), marks)
    got = {r.doc_id: r.score for r in toxicity.score(docs.filter("doc_id >= 400"), model).collect()}
    assert all((score >= 0.3) == (i % 5 == 0) for i, score in got.items())
    trie = toxicity.FuzzyTrie(["snarkwit"], ["blorg"])
    assert [trie.find(w) for w in ("snarkwit", "snarkwat", "snrkwit", "snarkkwit", "snorkwat", "blorgs", "")] == [2, 1, 1, 1, 0, 2, 0]
    assert toxicity.features('he said "snarkwit" today', trie)[1] > 0 and toxicity.features("you snarkwit", trie)[0] > 0
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score < 0.3
    assert toxicity.fit(docs, marks.filter("toxic = 0")).base == 0


def test_digits_and_signs_in_place_of_letters():
    """The texts are made up for the test."""
    trie = toxicity.FuzzyTrie(["idiot", "trash"], [])
    for text in ("you id1ot", "what tr@sh", "tr*sh talk"):
        assert toxicity.features(text, trie)[2] > 0
    assert toxicity.features("idiot!trash", trie)[0] == toxicity.features("idiot trash", trie)[0] > 0
    assert toxicity.features("it's 5 o'clock, id 1 ot", trie) == [0.0] * 5


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    texts = [prose(rng, "xa", rng.randint(30, 200)) + f" é{i}" for i in range(80)] + ["", None, "a"]
    texts[10] = texts[11]
    got = i_match.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, r in enumerate(got):
        cut = len(plain[i]) // 4
        edited = plain[i][:len(plain[i]) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(plain[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_next == 1
    assert sum(r.near_edited for r in got) > 2 * sum(r.near_next for r in got)
    assert i_match.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_leaks_need_question_and_answer(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, "xa", 30) + f" q{i}. " + prose(rng, "xb", 8) + f" r{i}.") for i in range(30)] + [(99, None), (98, " ")]
    around = lambda text: prose(rng, "xa", rng.randint(0, 200)) + " " + text + " " + prose(rng, "xb", rng.randint(0, 200))
    rows = [(i, around(items[i][1].upper())) for i in range(20)] + [(100 + i, around(items[i][1].split(". ")[0])) for i in range(10)]
    rows += [(200, None), (201, ""), (3, rows[3][1]), (202, prose(rng, "xa", 5000))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), words_at_once=500)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def test_index_finds_all_that_direct_scoring_finds():
    rng = np.random.default_rng(6)
    word = lambda: f"w{int(rng.zipf(1.3)) % 400}"
    items = [(i, " ".join(word() for _ in range(rng.integers(1, 40)))) for i in range(203)]
    index = ItemIndex.build(items)
    weights = np.zeros((len(index.terms), index.width))
    weights[index.keys // index.width, index.keys % index.width] = index.weights
    assert weights.sum(0)[:203] == pytest.approx(1)
    queries = [sorted({index.terms[w] for w in (word() for _ in range(rng.integers(1, 150))) if w in index.terms}) for _ in range(300)]
    passages, terms = np.repeat(np.arange(300), [len(q) for q in queries]), np.array([t for q in queries for t in q])
    for least in (0.3, 0.6, 0.9):
        wanted = {(p, int(i)) for p, q in enumerate(queries) for i in np.flatnonzero(weights[q].sum(0) >= least - 1e-9)}
        got = list(index.search(passages, terms, least))
        assert {(p, i) for p, i, _ in got} == wanted and len(got) == len(wanted) > 20
        assert all(score == pytest.approx(weights[queries[p], i].sum()) for p, i, score in got)
    assert list(index.search(passages[:0], terms[:0], 0.6)) == []


def test_leaks_in_very_long_texts_and_empty_tables(spark):
    rng = random.Random(7)
    items = spark.createDataFrame([(i, prose(rng, "xa", 30) + f" q{i}. " + prose(rng, "xb", 8) + f" r{i}.") for i in range(9)], "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    filler = prose(rng, "xb", 49_990)  # the second item lies across the end of a piece
    docs = spark.createDataFrame([(1, f"{texts[1]} {filler} {texts[2]} {filler} {texts[3]}", "old")], "doc_id long, text string, score string")
    assert sorted(r.item_id for r in find_leaks(docs, items).collect()) == [1, 2, 3]
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_leaks_with_short_answers(spark):
    """Items and texts are made up for the test."""
    question = "Which of the nine harbours on the northern coast stays free of ice all winter?"
    items = [(1, f"{question} Er."), (2, "Why so? Because tides carry warm water past the old lighthouse every single day."), (3, "Quokka!"), (4, "Zanzibar? Never.")]
    filler = "plain words stand here " * 60
    rows = [(1, f"{filler}{question} Er. {filler}"), (2, f"{filler}{question.upper()} The answer is: er {filler}"), (3, f"{filler} {items[1][1]} {filler}"),
            (4, f"{filler} quokka {filler}"), (5, f"{filler} Zanzibar? Never. {filler}"), (6, f"{question} {filler} er"), (7, f"er {question} {filler}"), (8, f"never {filler} zanzibar")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}?é", f"<p>{'row ' * 50}{i % 20} ü</p>") for i in range(60)] + [(100, None, None), (101, "u", ""), (None, "u", "<p>last</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    archives = warc.write_archives(df, folder, dictionary=warc.train_dictionary(df, size=2048), archive_bytes=2000)
    got = {r.page_id: r for r in warc.read_archives(spark, archives, folder).collect()}
    assert len(got) == len(pages) and archives.count() > 1
    for i, _, html in pages:
        payload, r = (html or "").encode(), got[i]
        first = min(((j for j, _, h in pages if (h or "") == (html or "") and j is not None)), default=None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, tmp_path, name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR isn't set")
    path = os.path.join(folder, name)
    texts = ["It's a test, isn't it?", "  two\n\nlines\tand é <|endoftext|> x.", "", None, "ÀÉ!!! 12345 ΣΑΣ. don't.", "same", "same", "word " * 3000, "a b c\x1fd.", "...,", "<|STARTOFTEXT|>, İI"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.n_tokens for r in count_tokens(docs, path, f"{tmp_path}/cache").orderBy("doc_id").collect()]
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        wanted = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in texts]
    else:
        from tokenizers import Tokenizer
        wanted = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == wanted
    before = spark.read.parquet(f"{tmp_path}/cache").count()
    assert count_tokens(docs.withColumn("n_bytes", F.lit("old")), path, f"{tmp_path}/cache").count() == len(texts)
    assert spark.read.parquet(f"{tmp_path}/cache").count() == before == len({t or "" for t in texts})
