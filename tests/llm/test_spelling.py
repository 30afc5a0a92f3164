"""Spelling variants against a direct comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pagetide.llm.spelling import near_words, neighbours, spelling_variants, words_of


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def direct(texts: list[str | None], times: int = 5) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]+", lambda m: m[0].lower(), w)])
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_texts(rng: random.Random, size: int) -> list[str | None]:
    """Texts of made-up words over few letters, so that many are one edit apart."""
    letters = "abÉé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(size)]
    weights = [rng.choice([1, 2, 10, 60, 400]) for _ in words]
    texts: list[str | None] = [", ".join(rng.choices(words, weights, k=200)) for _ in range(60)]
    # A chain of forms, each five times as frequent as the one before.
    texts += [" ".join(["zzzzzz"] * 5 + ["zzzzzy"] * 25 + ["ZZZZYY"] * 125 + ["zzzyyy"] * 625), None, "", "1234 -- ", "zzzzzz×÷zzzzzz " * 5, "y" * 50_000]
    return texts


def test_equals_comparison_of_all_pairs(spark):
    texts = made_up_texts(random.Random(3), 150)
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    got = spelling_variants(words_of(docs)).collect()
    assert {tuple(r) for r in got} == direct(texts) and len(got) == len({r.word for r in got})
    assert {r.word: r.root for r in got}["zzzzzz"] == "zzzyyy"


@pytest.mark.parametrize("crowd", [0, 3, 40])
def test_crowded_groups_lose_and_repeat_no_pair(spark, crowd):
    rng = random.Random(crowd)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(6, 9))) for _ in range(300)})
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), crowd=crowd).collect()
    assert {r.word: r.n_near for r in got} == {w: n for w in words if (n := sum(one_edit(w, v) for v in words))}


def test_neighbours_in_a_sorted_list():
    rng = random.Random(5)
    for _ in range(200):
        texts = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(3, 4))) for _ in range(rng.randint(0, 40))})
        got = list(neighbours(texts))
        assert sorted(got) == [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if one_edit(texts[i], texts[j])]


def test_empty_table(spark):
    assert spelling_variants(words_of(spark.createDataFrame([], "text string"))).collect() == []
