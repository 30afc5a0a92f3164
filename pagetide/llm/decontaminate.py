"""Finding benchmark items in a training corpus with a BM25 index of the items.

Every passage of every document is a query.  Contributions are divided by the score an
item has for its own text, so one threshold, a share of that score, serves all items.
The index is inverted: a term lists the items that have it, cut into blocks with the
highest contribution of each.  As in block-max WAND, a block is scored only where the
highest contributions of the passage's terms together reach the threshold, so nothing above
it is missed.  Many passages are searched in one step.
What is found must then overlap the item's question and its answer word for word.  An
answer of one or two words, as "No.", proves little by itself, so it must stand close
behind the question.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.workers import ship_package_code

WORD = regex.compile(r"\w+")
BLOCK = 8
AT_ONCE = 1_000_000  # list entries that one step of a search reads
SCORED = 2_000  # blocks scored in one step
PIECE = 50_000  # words of texts held at once
GRAM = 3
NEAR = 8  # words that may stand between a question and a short answer


def grams(words: list[str], size: int = GRAM) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def follows(words: list[str], before: list[str], part: list[str]) -> bool:
    """Whether ``part`` stands in ``words`` at most NEAR words after where ``before`` ends."""
    ends: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - GRAM + 1):
        ends.setdefault(tuple(words[i:i + GRAM]), []).append(i + GRAM)
    for rest in range(len(before) - GRAM + 1):  # words after the last run that both have
        last = len(before) - rest
        if found := ends.get(tuple(before[last - GRAM:last])):
            return any(words[i:i + len(part)] == part for end in found for i in range(end, end + rest + NEAR + 1))
    return False


def shares(words: list[str], question: list[str], answer: list[str], around: list[str]) -> tuple[float, float]:
    """Shares of question and answer that a passage's ``words`` hold.  ``around`` has NEAR more words on either side."""
    def share(part: list[str]) -> float:
        wanted = grams(part, min(GRAM, len(part))) if part else set()
        return len(wanted & grams(words, min(GRAM, len(part)))) / len(wanted) if wanted else 1.0

    if 0 < len(answer) < GRAM:
        return share(question), float(follows(around, question, answer))
    if answer and len(question) < GRAM:
        return float(follows(around[::-1], answer[::-1], question[::-1])), share(answer)
    return share(question), share(answer)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item up to its last sentence, and of that sentence.  One sentence is all
    question, and so are two short ones."""
    parts = [p for p in regex.split(r"(?<=[.!?])\s+|\n+", text.lower()) if WORD.search(p)]
    question, answer = [w for p in parts[:-1] for w in WORD.findall(p)], WORD.findall(parts[-1]) if parts else []
    return (question, answer) if max(len(question), len(answer)) >= GRAM and question else (question + answer, [])


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges in a row, each with the position of its range."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class ItemIndex:
    """Inverted lists of normalised BM25 contributions.

    ``keys`` are term * width + item in order, with their ``weights``.  Term t has the entries
    ``lists[t]`` to ``lists[t + 1]`` of ``blocks`` and ``most``, the highest weight in each block.
    Items are in order of length, so those of a block have similar weights."""

    items: list[int]
    texts: list[str]
    terms: dict[str, int]
    longest: int
    width: int
    keys: np.ndarray
    weights: np.ndarray
    lists: np.ndarray
    blocks: np.ndarray
    most: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75) -> ItemIndex:
        items = sorted(items, key=lambda i: (len(WORD.findall(i[1].lower())), i))
        counts = [Counter(WORD.findall(t.lower())) for _, t in items]
        lengths = [c.total() for c in counts]
        spread = Counter(w for c in counts for w in c)
        terms = {w: i for i, w in enumerate(sorted(spread))}
        mean, width = sum(lengths) / len(items), -(-len(items) // BLOCK) * BLOCK
        keys, weights = [], []
        for i, (c, length) in enumerate(zip(counts, lengths)):
            own = [math.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean)) for w, n in c.items()]
            keys += [terms[w] * width + i for w in c]
            weights += [value / sum(own) for value in own]
        order = np.argsort(keys)
        keys, weights = np.array(keys, np.int64)[order], np.array(weights)[order]
        first = np.flatnonzero(np.diff(keys // BLOCK, prepend=-1))
        block_terms, most = keys[first] // width, np.maximum.reduceat(weights, first)
        lists = np.searchsorted(block_terms, np.arange(len(terms) + 1))
        return cls([i for i, _ in items], [t for _, t in items], terms, max(lengths), width, keys, weights,
                   lists, keys[first] % width // BLOCK, most)

    def search(self, passages: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """(passage, item position, score) of everything that scores ``least`` or more; rows are
        distinct (passage, term) pairs in the order of passages."""
        if not len(terms):
            return
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        work = np.add.reduceat(self.lists[terms + 1] - self.lists[terms], starts) + self.width // BLOCK
        parts = np.flatnonzero(np.diff(np.cumsum(work) // AT_ONCE, prepend=-1))
        for begin, end in zip(starts[parts], [*starts[parts[1:]], len(terms)]):
            yield from self._search(passages[begin:end], terms[begin:end], least)

    def _search(self, passages: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        blocks, enough = self.width // BLOCK, least - 1e-9
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        ends = np.append(starts[1:], len(terms))
        number = np.repeat(np.arange(len(starts)), ends - starts)
        owner, at = ranges(self.lists[terms], self.lists[terms + 1])
        bounds = np.bincount(number[owner] * blocks + self.blocks[at], self.most[at], len(starts) * blocks)
        hopeful = np.flatnonzero(bounds >= enough)
        for some in np.split(hopeful, range(SCORED, len(hopeful), SCORED)):
            passage, block = np.divmod(some, blocks)
            pair, row = ranges(starts[passage], ends[passage])
            low = terms[row] * self.width + block[pair] * BLOCK
            entry, at = ranges(np.searchsorted(self.keys, low), np.searchsorted(self.keys, low + BLOCK))
            scores = np.bincount(pair[entry] * BLOCK + self.keys[at] % BLOCK, self.weights[at], len(some) * BLOCK)
            for hit in np.flatnonzero(scores >= enough):
                yield int(passages[starts[passage[hit // BLOCK]]]), int(block[hit // BLOCK] * BLOCK + hit % BLOCK), float(scores[hit])


def find_leaks(docs: DataFrame, items: DataFrame, *, least: float = 0.6, overlap: float = 0.6, words_at_once: int = 1_000_000,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of items found in documents.

    A passage is retrieved at ``least`` of the item's own BM25 score, and counts if it holds
    ``overlap`` of the three-word runs of both question and answer.  A question or answer of
    fewer than three words must stand whole within a few words of the other.  Case and
    punctuation don't matter.  Passages overlap by the longest item, so none is cut.  An index holds
    items of about ``words_at_once`` words together, which bounds what a task holds; every text is
    queried against each index.  Very long texts are searched piece by piece.

    Null or empty texts and items match nothing, and neither do empty tables.  Rows that share an id are searched one by one
    and reported once.  Other columns are not read."""
    ship_package_code()
    spark = docs.sparkSession
    usable = items.filter(F.col(item_text_col).rlike(r"\w")).select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    words = usable.agg(F.sum(F.regexp_count("text", F.lit(r"(?U)\w+")))).first()[0] or 0
    parts = max(1, math.ceil(words / words_at_once))
    found = None
    for number in range(parts):
        rows = usable.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == number).distinct().orderBy("item", "text").collect()
        shipped = spark.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in rows]) if rows else None)
        leaks = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
            _searcher(shipped, least, overlap), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])


def _searcher(shipped, least: float, overlap: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shipped.value
        for rows in batches:
            out = [x for some in _pieces(rows["id"], rows["text"], index.longest) for x in _leaks(index, some, least, overlap)] if index else []
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return search


def _step(longest: int) -> int:
    return max(64, longest)


def _pieces(ids: Iterable[int], texts: Iterable[str | None], longest: int) -> Iterator[list[tuple[int, list[str]]]]:
    """Lists of (id, words) with about PIECE words.  Longer texts are cut into pieces that overlap by more than an item."""
    held, size, both = [], 0, 2 * (_step(longest) + NEAR)
    for i, text in zip(ids, texts):
        lower, before = (text or "").lower(), []
        words = iter(WORD.findall(lower)) if len(lower) < 10 * PIECE else (m[0] for m in WORD.finditer(lower))
        while new := list(islice(words, PIECE)):
            held.append((i, before + new))
            size, before = size + len(new), held[-1][1][-both:]
            if size >= PIECE:
                yield held
                held, size = [], 0
    yield held


def _leaks(index: ItemIndex, texts: list[tuple[int, list[str]]], least: float, overlap: float) -> Iterator[tuple]:
    step = _step(index.longest)
    sizes = np.array([len(w) for _, w in texts], np.int64)
    # Two passages of 2 * step words hold each word: the one that starts in its stretch and the one before.
    stretches = -(-sizes // step) + 1
    first = np.cumsum(stretches) - stretches
    terms = np.array([index.terms.get(w, -1) for _, x in texts for w in x], np.int64)
    own = np.repeat(first, sizes) + (np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // step + 1
    known = terms >= 0
    keys = np.unique(np.concatenate([own[known], own[known] - 1]) * len(index.terms) + np.tile(terms[known], 2))
    for passage, item, score in index.search(keys // len(index.terms), keys % len(index.terms), least):
        doc = int(np.searchsorted(first, passage, side="right")) - 1
        words, begin = texts[doc][1], (passage - int(first[doc]) - 1) * step
        end = begin + 2 * step
        found = shares(words[max(0, begin):end], *question_and_answer(index.texts[item]), words[max(0, begin - NEAR):end + NEAR])
        if min(found) >= overlap:
            yield texts[doc][0], index.items[item], min(score, 1.0), *found
