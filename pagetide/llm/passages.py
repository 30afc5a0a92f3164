"""Finding windows of text that occur earlier in a corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one
document.  All operators here work in the same five steps, each of them one
grouped pass, so that texts are shuffled once and hot passages stay small:

1. Documents are dealt to parts by the hash of their id.  In each part the
   rolling hash of short grams picks a trigger in every window: the gram with
   the smallest hash.  Neighbouring windows with the same trigger make a phrase.
2. Phrases meet by trigger.  A phrase that equals an earlier one is repeated as
   a whole.  Equal phrases of one part were merged before the shuffle, so the
   most common passage brings one row per part.  A trigger with many phrases in one
   part, as in a footer under different texts, brings only their number: they stay
   open, and other parts learn that they share it.
3. What is left can repeat only where two *different* phrases share a trigger,
   around the edges of repeated passages.  Their texts are cut out, equal ones of a
   part once.
4. The caller's ``resolve`` compares these texts exactly.
5. Repeated windows go back to their part and are marked in the documents.

Phrases are compared by 64-bit hashes, their edges as text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.llm.rolling import BYTE_SYMBOLS, Sums, pack, sliding_min, unpack
from pagetide.workers import ship_package_code

CHUNK = 1 << 16
LAST_ID = np.iinfo(np.int64).max
PHRASE = (np.uint32, np.uint64, np.int64, np.uint32)  # trigger, phrase hash, document, start
EDGE = (np.uint32, np.int64, np.uint32)  # trigger, document, start
CROWD = 4096
SPREAD = 64  # phrases with one trigger that a part sends to meet others
ROWS = "key int, part int, kind int, places binary, texts binary"
REPEATED, EDGES, CROWDED, COUNTED, WAITING = range(5)


@dataclass(frozen=True)
class Windows:
    """How texts are read and compared.

    Windows have ``size`` symbols, triggers ``gram``.  With ``within`` a window may
    also repeat an earlier one of its own document.

    - ``read(texts)`` gives the symbols of some texts (bytes or 64-bit hashes), one after
      another, and where each ends.
    - ``cut(texts, places, crowded)`` yields (grouping hashes, places, texts) for edges:
      equal windows must get equal hashes.  Places marked ``crowded`` have triggers
      with so many contexts that one task shouldn't hold them all.
    - ``resolve(places, texts)`` gives, for each repeated window, the index of its place
      and its start, in that order.
    """

    size: int
    gram: int
    within: bool
    read: Callable
    cut: Callable
    resolve: Callable


def cut_phrases(symbols: np.ndarray, ends: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Phrases as (start, windows, trigger hash, phrase hash), in order."""
    valid = np.ones(len(symbols), bool)
    begin = 0
    for end in ends:
        valid[max(begin, end - size + 1):end] = False
        begin = end
    out = []
    low = np.uint64(0xFFFFFFFF)
    for at in range(0, len(symbols) - size + 1, CHUNK):
        part = symbols[at:at + CHUNK + size - 1]
        part = BYTE_SYMBOLS[part] if part.dtype == np.uint8 else part
        starts = np.flatnonzero(valid[at:at + len(part) - size + 1])
        if not len(starts):
            continue
        sums = Sums(part)
        grams = sums.grams(gram)
        first = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), size - gram + 1)
        trigger = (first[starts] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(trigger) != 0) | (np.diff(starts) != 1))))
        lo, count = starts[new], np.diff(np.append(new, len(starts)))
        out.append((lo + at, count, grams[trigger[new]], sums.slices(lo, lo + count + size - 1)))
    if not out:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*out))


def _earliest(phrase: np.ndarray, doc: np.ndarray, start: np.ndarray, within: bool) -> np.ndarray:
    """Marks phrases that equal an earlier one."""
    order = np.lexsort((start, doc, phrase))
    first = np.concatenate(([True], phrase[order][1:] != phrase[order][:-1]))[:len(order)]
    later = np.ones(len(order), bool)
    later[order] = ~first if within else doc[order] != doc[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
    return later


def _table(rows: list[tuple]) -> pa.Table:
    key, part, kind, places, texts = zip(*rows) if rows else [()] * 5
    return pa.table({"key": pa.array(key, pa.int32()), "part": pa.array(part, pa.int32()), "kind": pa.array(kind, pa.int32()),
                     "places": pa.array(places, pa.binary()), "texts": pa.array(texts, pa.binary())})


def _split(key: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(key, its positions) for each distinct key."""
    order = np.argsort(key, kind="stable")
    found, at = np.unique(key[order], return_index=True)
    return [(int(k), x) for k, x in zip(found, np.split(order, at[1:]))]


def _ordered(docs: pa.Table) -> pa.Table:
    """Documents by id, then text: rows that share an id are read as one document in pieces."""
    return docs.sort_by([("_id", "ascending"), ("_text", "ascending")]).combine_chunks()


def _texts(docs: pa.Table) -> list[bytes]:
    return [x or b"" for x in docs["_text"].to_pylist()]


def _owners(docs: pa.Table, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    ids = docs["_id"].fill_null(LAST_ID).to_numpy()
    return ids[np.searchsorted(ends, at, side="right")]


def remove_repeats(docs: DataFrame, windows: Windows, finish: Callable, extra: str, *, id_col: str, text_col: str,
                   part_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with the columns ``extra``, which ``finish(texts, repeated)`` makes from each
    part's texts and the mask of symbols covered by repeated windows.

    ``part_bytes`` sizes the groups that one task holds at a time."""
    ship_package_code()
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    buckets = max(1, math.ceil(parts / 4))
    size = windows.size
    short = np.uint8 if size < 256 else np.uint32  # holds the number of windows with one trigger, at most ``size``

    named = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts)).cast("int").alias("_part"),
                        F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"),
                        *[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(docs.columns)])
    dealt = named.groupBy("_part")

    def find(docs: pa.Table) -> pa.Table:
        docs = _ordered(docs)
        part = docs["_part"][0].as_py()
        symbols, ends = windows.read(_texts(docs))
        lo, count, trigger, phrase = cut_phrases(symbols, ends, size, windows.gram)
        doc = _owners(docs, ends, lo)
        later = _earliest(phrase, doc, lo, windows.within)
        key = (trigger % np.uint64(buckets)).astype(np.int32)
        kept = np.flatnonzero(~later)
        distinct = kept[np.unique(phrase[kept], return_index=True)[1]]
        common, contexts = np.unique(trigger[distinct], return_counts=True)
        common, contexts = common[contexts > SPREAD], contexts[contexts > SPREAD]
        many = np.isin(trigger[kept], common)
        many, kept = kept[many], kept[~many]
        rows = [(k, part, EDGES, pack((trigger[x] >> np.uint64(32)).astype(np.uint32), phrase[x], doc[x],
                                      lo[x].astype(np.uint32), count[x].astype(short)), None)
                for k, x in ((k, kept[x]) for k, x in _split(key[kept]))]
        for t, n in zip(common, contexts):
            x = many[trigger[many] == t]
            rows.append((int(t % np.uint64(buckets)), part, COUNTED, pack(np.array([n], np.int64)), t.tobytes()))
            rows.append((part % buckets, part, WAITING, pack((trigger[x] >> np.uint64(32)).astype(np.uint32), doc[x],
                                                             lo[x].astype(np.uint32), count[x].astype(short)), t.tobytes()))
        if later.any():
            rows.append((part % buckets, part, REPEATED, pack(lo[later].astype(np.uint32), count[later].astype(short)), None))
        return _table(rows)

    def judge(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        out = [(0, r["part"], r["kind"], r["places"], r["texts"]) for r in rows if r["kind"] in (REPEATED, WAITING)]
        counted = [r for r in rows if r["kind"] == COUNTED]
        rows = [r for r in rows if r["kind"] == EDGES]
        if not rows and not counted:
            return _table(out)
        found = [unpack(r["places"], *PHRASE, short) for r in rows] or [unpack(b"", *PHRASE, short)]
        part = np.repeat(np.array([r["part"] for r in rows] or [0]), [len(x[0]) for x in found])
        trigger, phrase, doc, start, count = (np.concatenate(x) for x in zip(*found))
        later = _earliest(phrase, doc, start, windows.within)
        # Phrases still open, whose trigger occurs in another phrase too.
        order = np.lexsort((phrase, trigger))
        t, p = trigger[order], phrase[order]
        fresh = np.concatenate(([True], (t[1:] != t[:-1]) | (p[1:] != p[:-1])))[:len(order)]
        common = np.frombuffer(b"".join(r["texts"] for r in counted), np.uint64) >> np.uint64(32)
        number = np.frombuffer(b"".join(r["places"] for r in counted), np.int64)
        _, group = np.unique(np.concatenate([t, common.astype(np.uint32)]), return_inverse=True)
        total = np.bincount(group, np.concatenate([fresh, number])).astype(np.int64)[group]
        contexts = np.zeros(len(order), np.int64)
        contexts[order] = total[:len(order)]
        out += [(0, r["part"], CROWDED, b"", r["texts"]) for r, n in zip(counted, total[len(order):]) if n > CROWD]
        for k, at in _split(part) if len(part) else ():
            x = at[later[at]]
            if len(x):
                out.append((0, k, REPEATED, pack(start[x], count[x]), None))
            for kind, wanted in ((EDGES, (contexts[at] > 1) & (contexts[at] <= CROWD)), (CROWDED, contexts[at] > CROWD)):
                x = at[~later[at] & wanted]
                if len(x):
                    out.append((0, k, kind, pack(trigger[x], doc[x], start[x], count[x]), None))
        return _table(out)

    def show(docs: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        if not rows:
            return _table([])
        part = rows[0]["part"]
        out = [(part % buckets, part, REPEATED, r["places"], None) for r in rows if r["kind"] == REPEATED]
        crowds = {r["texts"] for r in rows if r["kind"] == CROWDED and r["texts"]}
        open_ = [r for r in rows if r["kind"] != REPEATED and r["places"]]
        if not open_:
            return _table(out)
        found = [unpack(r["places"], *EDGE, short) for r in open_]
        crowded = np.repeat([r["kind"] == CROWDED or r["texts"] in crowds for r in open_], [len(x[0]) for x in found])
        places = [np.concatenate(x) for x in zip(*found)]
        for key, places, texts in windows.cut(_texts(_ordered(docs)), places, crowded):
            numbers: dict[bytes, int] = {}
            same = np.array([numbers.setdefault(t, len(numbers)) for t in texts], np.int64)
            later = _earliest(same, places[1], places[2], windows.within)
            if later.any():
                out.append((part % buckets, part, REPEATED, pack(places[2][later], places[3][later]), None))
            kept = np.flatnonzero(~later)
            for k, x in _split((key[kept] % np.uint64(buckets)).astype(np.int32)) if len(kept) else ():
                x = kept[x]
                out.append((k, part, EDGES, pack(*(p[x] for p in places)), b"".join(texts[i] for i in x)))
        return _table(out)

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        out = [(0, r["part"], REPEATED, r["places"], None) for r in rows if r["kind"] == REPEATED]
        rows = [r for r in rows if r["kind"] == EDGES]
        if rows:
            found = [unpack(r["places"], *EDGE, short) for r in rows]
            part = np.repeat([r["part"] for r in rows], [len(x[0]) for x in found])
            owner, start = windows.resolve([np.concatenate(x) for x in zip(*found)], b"".join(r["texts"] for r in rows))
            if len(owner):
                new = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(start) != 1))))
                owner, start, count = owner[new], start[new], np.diff(np.append(new, len(owner)))
                for k, x in _split(part[owner]):
                    out.append((0, k, REPEATED, pack(start[x].astype(np.uint32), count[x].astype(short)), None))
        return _table(out)

    def mark(docs: pa.Table, rows: pa.Table) -> pa.Table:
        docs = _ordered(docs)
        texts = _texts(docs)

        def repeated(n: int) -> np.ndarray:
            """Mask of the n symbols covered by repeated windows."""
            steps = np.zeros(n + 1, np.int32)
            for places in rows["places"].to_pylist():
                start, count = unpack(places, np.uint32, short)
                np.add.at(steps, start, 1)
                np.add.at(steps, start.astype(np.int64) + count + size - 1, -1)
            return np.cumsum(steps[:n]) > 0

        return pa.table([*(docs[f"in_{i}"] for i in keep), *finish(texts, repeated)], names=names)

    new = [f.strip().split(" ")[0] for f in extra.split(",")]
    keep = [i for i, c in enumerate(docs.columns) if c not in new]
    schema = docs.select(*[F.col(f"`{docs.columns[i]}`") for i in keep]).schema
    for f in StructType.fromDDL(extra):
        schema = schema.add(f)
    names = schema.names

    edges = (dealt.applyInArrow(find, ROWS).groupBy("key").applyInArrow(judge, ROWS))
    settled = (dealt.cogroup(edges.groupBy("part")).applyInArrow(show, ROWS).groupBy("key").applyInArrow(settle, ROWS))
    return dealt.cogroup(settled.groupBy("part")).applyInArrow(mark, schema)
