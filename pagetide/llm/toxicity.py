"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that labelled toxic texts use far more
than others.  Its trie is intersected with Levenshtein automata: a state is the set of
trie nodes reachable with at most one edit, and states are built as texts need them, so
a word costs one lookup per letter and most words fail after a few.  Hits count by their
context: inside quotation marks, or near a word of reporting, they weigh in separately,
and a logistic model learns from labels what each kind means.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir
from pagetide.workers import ship_package_code

WORD = regex.compile(r"[^\W\d_]+")
# Words with single digits or signs between letters, but not those that usually join words.
SIGN = r"[^\s\p{L}\p{M}'’‘\-‐–—.,;:/\"“”«»„()]"
MASKED = regex.compile(rf"[^\W\d_]++(?:{SIGN}[^\W\d_]++)*+")
BETWEEN = regex.compile(rf"{SIGN}(?<=[^\W\d_].)(?=[^\W\d_])")  # much faster to look for
STEM = 5
FUZZY_FROM = 5  # shorter terms must match exactly
CONTEXT = 6  # words on either side
REPORTING = frozenset("said says say wrote writes called quote quoted quotes cited reported".split())
OPENING, CLOSING, EITHER = "“«„", "”»", '"'
REMEMBERED = 400_000


class FuzzyTrie:
    """``find(word)`` gives 2 for a term or a word that begins with a stem, 1 for a term one
    edit away, else 0."""

    def __init__(self, words: list[str], stems: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._term: list[int] = [0]  # length of the term that ends here
        self._stem: list[bool] = [False]
        for term, is_stem in [*((w, False) for w in words), *((s, True) for s in stems)]:
            node = 0
            for c in term:
                if c not in self._children[node]:
                    self._children[node][c] = len(self._children)
                    self._children.append({})
                    self._term.append(0)
                    self._stem.append(False)
                node = self._children[node][c]
            if is_stem:
                self._stem[node] = True
            else:
                self._term[node] = len(term)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._value: list[int] = []
        self._dead = self._state({})
        self._start = self._state({0: 0})
        self._known: dict[str, int] = {}

    def _state(self, reached: dict[int, int]) -> int:
        for node, edits in list(reached.items()):  # a letter of the term is missing from the word
            if edits == 0:
                for child in self._children[node].values():
                    reached.setdefault(child, 1)
        key = frozenset(reached.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._next.append({})
            self._value.append(max((2 if edits == 0 else int(self._term[node] >= FUZZY_FROM) for node, edits in key if self._term[node]), default=0))
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        """The next state, or -1 where a stem has matched."""
        reached: dict[int, int] = {}
        for node, edits in self._sets[state]:
            child = self._children[node].get(letter)
            if child is not None:
                if edits == 0 and self._stem[child]:
                    return -1
                reached[child] = min(edits, reached.get(child, 1))
            if edits == 0:
                reached.setdefault(node, 1)
                for other in self._children[node].values():
                    reached.setdefault(other, 1)
        return self._state(reached)

    def find(self, word: str) -> int:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > REMEMBERED:
                self._known.clear()
            state = self._start
            for letter in word:
                after = self._next[state].get(letter)
                if after is None:
                    after = self._next[state][letter] = self._step(state, letter)
                state = after
                if state <= self._dead:
                    break
            found = self._known[word] = 2 if state == -1 else self._value[state]
        return found


@dataclass
class ToxicityModel:
    """Terms, stems and the weights of ``features``; without labels, every score is ``base``."""

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    weights: np.ndarray | None = None
    base: float = 0.0

    def trie(self) -> FuzzyTrie:
        return FuzzyTrie(self.words, self.stems)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None or not len(rows):
            return np.full(len(rows), self.base)
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[1:] + self.weights[0], -50, 50)))


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a passage stands inside quotation marks on its line."""
    line = text[text.rfind("\n", 0, start) + 1:start]
    rest = text[end:text.find("\n", end) if text.find("\n", end) >= 0 else len(text)]
    if line.count(EITHER) % 2 and EITHER in rest:
        return True
    return max((line.rfind(c) for c in OPENING), default=-1) > max((line.rfind(c) for c in CLOSING), default=-1) and any(c in rest for c in CLOSING)


def places_of_words(text: str, trie: FuzzyTrie) -> list[tuple[int, int]]:
    """Where words start and end.  Letters around a digit or sign are one word if only the whole is a hit, as in "id1ot"."""
    places = []
    for m in MASKED.finditer(text):
        parts = [p.span() for p in WORD.finditer(text, *m.span())]
        whole = len(parts) > 1 and trie.find(m[0]) and not any(trie.find(text[a:b]) for a, b in parts)
        places += [m.span()] if whole else parts
    return places


def features(text: str | None, trie: FuzzyTrie) -> list[float]:
    """Exact and misspelled hits, each in the writer's own words or reported, and their density."""
    lower = (text or "").lower()
    find = trie.find
    if not any(map(find, set(WORD.findall(lower)))) and not (BETWEEN.search(lower) and any(map(find, set(MASKED.findall(lower))))):
        return [0.0] * 5
    counts = [0, 0, 0, 0]
    places = places_of_words(lower, trie)
    words = [lower[a:b] for a, b in places]
    for i, word in enumerate(words):
        hit = find(word)
        if hit:
            reported = quoted(lower, *places[i]) or not REPORTING.isdisjoint(words[max(0, i - CONTEXT):i + CONTEXT + 1])
            counts[2 * (hit == 1) + reported] += 1
    return [*(math.log1p(c) for c in counts), 10 * sum(counts) / len(words)]


def _logistic(rows: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 30) -> np.ndarray:
    """Newton steps for a logistic model with a small ridge."""
    x = np.hstack([np.ones((len(rows), 1)), rows])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 0.1 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        docs_per_label: int = 4000, terms: int = 3000) -> ToxicityModel:
    """Learns from a bounded sample: about ``docs_per_label`` labelled documents of each label,
    chosen by the hash of their id.  The lexicon holds at most ``terms`` words and as many stems.

    Null labels and texts are left out.  With one label only, all scores are its share."""
    ship_package_code()
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    usable = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).filter("id is not null").dropDuplicates(["id"])
    counts = {r[0]: r[1] for r in usable.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(base=float(1 in counts))
    share = F.when(F.col("toxic") == 1, min(1.0, docs_per_label / counts[1])).otherwise(min(1.0, docs_per_label / counts[0]))
    chosen = usable.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30) < share)
    # The sample's size is bounded by docs_per_label, so its ids can go to every task.
    sample = (docs.join(F.broadcast(chosen), docs[id_col] == chosen["id"]).select("toxic", F.col(text_col).alias("text"))
              .filter("text is not null").checkpoint())
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(base=float(counts[1] / sum(counts.values())))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    kinds = F.concat(words, F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))))
    bad, good = F.col("bad"), F.col("n") - F.col("bad")
    lift = ((bad + 0.5) / (sizes[1] + 1)) / ((good + 0.5) / (sizes[0] + 1))
    # How surprising it is that the texts with this term hold so many toxic ones.
    prior = sizes[1] / (sizes[0] + sizes[1])
    surprise = bad * F.log((bad + 1e-9) / F.col("n") / prior) + good * F.log((good + 1e-9) / F.col("n") / (1 - prior))
    found = (sample.select("toxic", F.explode(kinds).alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
             .filter("bad >= 3").withColumn("surprise", surprise).filter((lift >= 10) & (F.col("surprise") >= 8)))
    lexicon = [r.term for stem in (False, True)
               for r in found.filter(F.col("term").endswith("*") == stem).orderBy(F.desc("surprise"), "term").limit(terms).collect()]
    model = ToxicityModel([t for t in lexicon if t[-1] != "*"], [t[:-1] for t in lexicon if t[-1] == "*"])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = model.trie()
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "row": [features(t, trie) for t in rows["text"]]})

    rows = sample.mapInPandas(describe, "toxic int, row array<double>").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    weight = np.where(toxic == 1, counts[1] / sizes[1], counts[0] / sizes[0]) * len(rows) / sum(counts.values())
    model.weights = _logistic(np.array(rows["row"].tolist()), toxic, weight)
    return model


def score(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """Adds ``score``, from 0 to 1, for each whole text.

    A null or empty text scores as one without hits.  An input column named score is
    replaced; an empty table gives an empty result."""
    ship_package_code()
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = shipped.value.trie()
        for batch in texts:
            yield pd.Series(shipped.value.scores(np.array([features(t, trie) for t in batch]).reshape(-1, 5)))

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"], scored(F.col(text_col)).alias("score"))
