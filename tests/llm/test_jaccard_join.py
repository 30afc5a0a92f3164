"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pagetide.llm import jaccard_join
from pagetide.llm.components import connected_components
from pagetide.llm.jaccard_join import allocate, band, link_similar, signatures

SCHEMA = "doc_id long, text string, component_id string"


def made_up_docs() -> list[tuple]:
    """Random texts, chains of edited copies, exact copies, very short and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "the"] * 20
    rows = []
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 5, 12, 20, 25, 40, 80, 150, 400]))]
        for _ in range(rng.randint(1, 6)):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, len(words) // 40])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [None, "", " \n", "a b", "A  B", "a b c", "a b c d"]
    rng.shuffle(rows)
    return [(i, t, "old") for i, t in enumerate(rows)]


def expected(rows: list[tuple], percent: int) -> list[tuple]:
    def lower(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)

    sets = {}
    for i, t, _ in rows:
        w = lower(t or "").encode().split()
        sets[i] = {tuple(w[s:s + 3]) for s in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


@pytest.mark.parametrize("percent, block", [(90, 2000), (80, 3)])
def test_components_match_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    rows = made_up_docs()
    got = link_similar(spark.createDataFrame(rows, SCHEMA), percent=percent, bucket_bytes=20_000)
    assert sorted(map(tuple, got.collect())) == expected(rows, percent)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("docs", [10, 10**9])
def test_similar_sets_always_share_a_signature(docs):
    rng = np.random.default_rng(3)
    for size in (1, 5, 9, 10, 19, 30, 60, 200):
        for _ in range(30):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            lost = int(rng.integers(0, size // 10 + 1))
            b = a[lost:]
            if len(b) and 10 * len(b) >= 9 * size:
                levels = {band(len(a), 90) - 1, band(len(a), 90)} & {band(len(b), 90) - 1, band(len(b), 90)}
                assert any(np.intersect1d(signatures(a, k, *allocate(k, 90, docs)), signatures(b, k, *allocate(k, 90, docs))).size for k in levels)


def test_deletions_pay_off_where_many_documents_meet():
    assert allocate(30, 90, 10)[1] == 0
    assert allocate(30, 90, 10**9)[1] > 0


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 103), (103, 101), (7, 7), (200, 201), (200, 201)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 103: 100, 200: 200, 201: 200}
