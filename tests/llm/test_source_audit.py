"""The audit of sources against a direct computation term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pagetide.llm.source_audit import audit_sources


def direct(rows: list[tuple], least_docs: int, ranks: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in r] for r in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for g, s in counts if g == lang]

        def shares(count) -> dict:
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (size + len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            p = shares(counts[lang, s])
            parts = {"pair": [], "term": [((p[t] - q) ** 2 // q, t) for t, q in whole.items() if counts[lang, s][t] and p[t] > q]}
            for other in sources:
                if other != s:
                    q = shares(counts[lang, other])
                    parts["pair"].append((sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < ranks}
    return out


@pytest.mark.parametrize("least_docs, ranks", [(3, 200), (2, 7)])
def test_equals_direct_computation(spark, least_docs, ranks):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdÉz😀") for _ in range(rng.randint(1, 3))) for _ in range(120)]
    rows = [(rng.choice(["xa", "xb", None]), rng.choice(["s1", "s1", "s1", "s2", "é", "𝒳", None]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(300)]
    # A language without kept terms, sources without terms, repeated rows, a very long text and null texts.
    rows += [("xc", "s1", "one two"), ("xc", "s2", "1234"), ("xa", "none", None), ("xa", "odd", "12-3 _"), ("xb", "long", "Ab_cd É\n" * 20_000)] + [("xb", "s2", "Same SAME same")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = audit_sources(docs, least_docs=least_docs, ranks=ranks).collect()
    assert {tuple(r) for r in got} == direct(rows, least_docs, ranks) and len(set(got)) == len(got)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
