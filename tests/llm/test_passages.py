"""Repeated passages and substrings against direct searches over all windows."""

from __future__ import annotations

import random

import pytest

from pagetide.llm import passage_dedup, passages, substring_dedup
from pagetide.llm.passage_dedup import deep_nodes, remove_repeated_passages
from pagetide.llm.substring_dedup import remove_repeated_substrings

SCHEMA = "doc_id long, text string, kept string"


def made_up_docs(seed: int) -> list[tuple]:
    """Random texts with shared passages, copies, runs of one character and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "é", "dd.", "the", "x" * 30] + [f"w{i}" for i in range(40)]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 60))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)[rng.randint(0, 5):]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(200, None), (201, ""), (202, "ab " * 300), (203, "ab " * 250), (204, "z" * 500), (205, rows[3][1]), (205, rows[3][1]), (None, rows[4][1] + " end")]
    rng.shuffle(rows)
    return [(*r, "old") for r in rows]


def by_document(rows: list[tuple]) -> list[tuple]:
    return sorted(((2**63 - 1 if i is None else i, (t or "").encode()) for i, t, _ in rows))


def expected_words(rows: list[tuple], size: int) -> list[tuple]:
    first: dict = {}
    docs = [(i, t.split()) for i, t in by_document(rows)]
    flat = {}
    for i, w in docs:
        flat.setdefault(i, []).extend(w)
    ends = {}
    for i, w in docs:  # windows stay within one row's text
        for s in range(len(w) - size + 1):
            k = tuple(w[s:s + size])
            first[k] = min(first.get(k, i), i)
    out = []
    for i, w in docs:
        gone = set()
        for s in range(len(w) - size + 1):
            if first[tuple(w[s:s + size])] < i:
                gone.update(range(s, s + size))
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def expected_bytes(rows: list[tuple], size: int) -> list[tuple]:
    seen, out = set(), []
    for i, t in by_document(rows):
        gone = set()
        for s in range(len(t) - size + 1):
            k = t[s:s + size]
            if k in seen:
                gone.update(range(s, s + size))
            seen.add(k)
        spans = sum(1 for j in gone if j - 1 not in gone)
        out.append((i, len(t), len(gone), spans, bytes(x for j, x in enumerate(t) if j not in gone)))
    return sorted(out)


@pytest.mark.parametrize(("crowd", "spread"), [(4096, 64), (1, 64), (4096, 1), (12, 1)])
def test_words_match_a_direct_search(spark, monkeypatch, crowd, spread):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "SPREAD", spread)
    rows = made_up_docs(crowd)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), size=7, part_bytes=3000)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed", "kept"]
    found = sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect())
    assert found == expected_words(rows, 7)
    assert sum(r[2] for r in found) > 500


@pytest.mark.parametrize(("crowd", "spread"), [(4096, 64), (1, 64), (4096, 1), (12, 1)])
def test_bytes_match_a_direct_search(spark, monkeypatch, crowd, spread):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "SPREAD", spread)
    rows = made_up_docs(crowd + 1)
    got = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), size=40, part_bytes=3000)
    found = sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())
    assert found == expected_bytes(rows, 40)


@pytest.mark.parametrize("size", [255, 256, 500, 700])
def test_large_windows_match_a_direct_search(spark, size):
    rng = random.Random(size)
    passage = [f"{rng.getrandbits(16):x}" for _ in range(3000)]
    rows = [(i, " ".join([f"own{i}"] * i + passage[rng.randint(0, 900):rng.randint(1500, 3000)] + [f"{rng.getrandbits(20)}" for _ in range(50)]), "old") for i in range(8)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), size=size).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == expected_words(rows, size)
    got = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), size=size).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in got) == [x[:4] for x in expected_bytes(rows, size)]


@pytest.mark.parametrize("by_words", [True, False])
def test_a_common_footer_is_dealt_out(spark, monkeypatch, by_words):
    """No task gets one row per document that has the footer.  Texts are made up for the test."""
    rng = random.Random(9)
    footer = "all rights reserved by the harbour office of port ellen since nineteen hundred and four"
    rows = [(i, f"{rng.getrandbits(60):x} {rng.getrandbits(60):x} {footer} {rng.getrandbits(60):x} {rng.getrandbits(60):x}", "old") for i in range(600)]
    module, size = (passage_dedup, 13) if by_words else (substring_dedup, 80)
    resolver, earliest = module._resolver(size), passages._earliest

    def resolve(places, texts):
        assert texts.count(b"rights reserved by the harbour office of port ellen since nineteen hundred and") < 300
        return resolver(places, texts)

    def earliest_of_few(phrase, doc, start, within):
        assert len(set(doc.tolist())) < 500
        return earliest(phrase, doc, start, within)

    monkeypatch.setattr(module, "_resolver", lambda size: resolve)
    monkeypatch.setattr(passages, "_earliest", earliest_of_few)
    monkeypatch.setattr(passages, "CROWD", 100)
    monkeypatch.setattr(passages, "SPREAD", 4)
    docs = spark.createDataFrame(rows, SCHEMA)
    if by_words:
        got = remove_repeated_passages(docs, size=size, part_bytes=5000)
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got.collect()) == expected_words(rows, size)
    else:
        got = remove_repeated_substrings(docs, size=size, part_bytes=5000)
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == expected_bytes(rows, size)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    assert remove_repeated_substrings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_subtrees_split_large_groups():
    suffixes = [b"a b c", b"a b d", b"a b c", b"b b c", b"a b d", b"a b c"]
    for most in (1, 2, 100):
        assert sorted(sorted(n) for n in deep_nodes(suffixes, 3, most)) == [[0, 2, 5], [1, 4]]
