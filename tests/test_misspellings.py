"""Misspelled titles against a direct comparison of all pairs."""

from __future__ import annotations

import random
import re

from pagetide.operators.misspellings import misspelled_titles


def mistakes(a: str, b: str) -> bool:
    """Whether one added, left out, replaced or swapped character turns a into b."""
    if len(a) == len(b):
        places = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(places) == 1 or (len(places) == 2 and places[1] - places[0] == 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]])
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(short == long[:i] + long[i + 1:] for i in range(len(long)))


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    titles = {"".join(rng.choice("aabé1😀") for _ in range(rng.randint(4, 7))): rng.choice([1, 2, 90, 150, 400, 10_000]) for _ in range(900)}
    titles |= {"Velmora": 5000, "Velmroa": 50, "velmora": 51, "Year_2025": 9000, "Year_2026": 3, "Yaer_2025": 1, "x" * 1000: 800, "x" * 999: 8}
    digits = lambda t: re.sub("[^0-9]", "", t)
    expected = set()
    for a, n in titles.items():
        likely = [(-m, b) for b, m in titles.items() if m >= 100 * n and min(len(a), len(b)) >= 5 and digits(a) == digits(b) and mistakes(a, b)]
        if likely:
            expected.add((a, n, min(likely)[1], -min(likely)[0]))
    rows = [*titles.items(), ("Velmor", None), ("Velmorra", 0), ("Velmorb", -5)]
    got = misspelled_titles(spark.createDataFrame(rows, "page_title string, total_views long")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50
    assert ("Velmroa", 50, "Velmora", 5000) in expected and ("Yaer_2025", 1, "Year_2025", 9000) in expected
