"""Personal data against a direct search with plain patterns.  All numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pagetide.llm.personal_data import find_personal_data, running_sums

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def direct(text: str | None) -> list[tuple]:
    spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if holds(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_equals_a_direct_search(spark):
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@", ".", "_x@y.z", "+1 (017) 555-7713", "10.0.0.255", "1.2.3.256", "4111111111111111", "4111-1111 1111-1111", "0", "7", " ",
              "-", "+", "(", "😀", "é", "word", "00000000000000", "\n", "%", "1.2.3.4.5.6.7.8"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(3000)]
    # Many finds in one text.
    texts += [None, "", "a@b" + ".c" * 50_000, "1 " * 50_000, "+1" + "(" * 50_000, "😀x@y.zz, 4111111111111111; " * 3000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, found string").repartition(16)
    got = find_personal_data(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [(s.start, s.end, s.kind) for s in row.found if s.kind in PLAIN] == direct(texts[row.id]), texts[row.id][:200]
        assert all(texts[row.id][s.start:s.end] == s.text for s in row.found)


def test_long_runs_stay_cheap(spark):
    texts = ["1" * 1_000_000, "a" * 1_000_000 + "@", "1." * 500_000, "A" * 1_000_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    assert {r.id: len(r.found) for r in find_personal_data(docs).collect()} == {0: 0, 1: 0, 2: 125_000, 3: 0}


def test_checksums_and_context(spark):
    texts = {
        "Pay to IBAN DE89 3704 0044 0532 0130 00 today": ["iban"],
        "Pay to IBAN DE88 3704 0044 0532 0130 00 today": [],
        "GB82WEST12345698765432": ["iban"],
        "Call (030) 1234-5678 now": ["local_phone"],
        "Order (030) 1234-5678 now": [],
        "4111111111111111 5500005555555559": ["listed_card", "listed_card"],
        "invoice 4111111111111111 5500005555555559": ["listed_card"],
        "card 4111111111111111 5500005555555559": ["listed_card", "listed_card"],
        "+49 (030) 1234-5678": ["phone"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.found for r in find_personal_data(docs).collect()}
    assert {t: [s.kind for s in found] for t, found in got.items()} == texts
    scores = [got[t][0].score for t in ("invoice 4111111111111111 5500005555555559", "4111111111111111 5500005555555559", "card 4111111111111111 5500005555555559") if got[t]]
    assert scores == sorted(scores)


def test_running_sums_of_long_arrays(spark):
    rows = spark.range(1).select(*[running_sums(F.sequence(F.lit(1), F.lit(n))).alias(str(n)) for n in (1, 63, 64, 65, 500)]).first()
    assert all(row == [i * (i + 1) // 2 for i in range(1, len(row) + 1)] for row in rows) and [len(r) for r in rows] == [1, 63, 64, 65, 500]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "text string")).collect() == []
