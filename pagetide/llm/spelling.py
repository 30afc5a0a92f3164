"""Spelling variants: words of a corpus grouped with the far more frequent word one edit away.

Two words one edit apart share their first or their last half, so each word is compared
only with those that share a half with it.  The words of such a group are sorted, and
each is searched for in the list behind it: the edit matrix keeps one row for each letter
of the current word, three cells wide, the next word goes on from the letters that it
shares with it, and all words that begin with a failed prefix are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.store import ensure_checkpoint_dir
from pagetide.workers import ship_package_code

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUP = ["size", "turns", "shared"]
FOUND = "word string, n_near long, near_n long, near string"
ROWS_OUT = 10_000


def neighbours(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Positions i < j of texts that are one edit apart, in a sorted list of distinct texts
    whose lengths differ by one at most."""
    shared = [0] * len(texts)  # letters shared with the text before
    for j in range(1, len(texts)):
        a, b = texts[j - 1], texts[j]
        n, most = 0, min(len(a), len(b))
        while n < most and a[n] == b[n]:
            n += 1
        shared[j] = n
    after = [len(texts)] * len(texts)  # the next text that shares less than this one
    waiting: list[int] = []
    for j, n in enumerate(shared):
        while waiting and shared[waiting[-1]] > n:
            after[waiting.pop()] = j
        waiting.append(j)

    for i, text in enumerate(texts):
        letters = f"\0{text}\0\0"
        rows = [(2, 0, 1)]  # edits from the first d letters to d - 1, d and d + 1 letters of ``text``
        j = i + 1
        while j < len(texts):
            other = texts[j]
            del rows[shared[j] + 1:]
            low, same, high = rows[-1]
            for depth in range(len(rows) - 1, len(other)):
                c = other[depth]
                low = min(low + (letters[depth] != c), same + 1)
                same = min(same + (letters[depth + 1] != c), high + 1, low + 1)
                high = min(high + (letters[depth + 2] != c), same + 1)
                if low > 1 and same > 1 and high > 1:
                    j += 1
                    while j < len(texts) and shared[j] > depth:
                        j = after[j]
                    break
                rows.append((low, same, high))
            else:
                if rows[-1][len(text) - len(other) + 1] == 1:
                    yield i, j
                j += 1


def meet_here(a: str, b: str, size: int, turns: str) -> bool:
    """Whether a pair belongs to the group that ``turns`` leads to.  Of two groups that both
    words are in, it belongs to that of the shared first half."""
    for turn in turns:
        half = size // 2
        first = a[:half] == b[:half]
        if first != (turn == "f"):
            return False
        a, b = (a[half:], b[half:]) if first else (a[:-half], b[:-half])
        size -= half
    return True


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group, how many near words the group has and the most frequent."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        word, count, n, near = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(count, pa.int64()), pa.array(n, pa.int64()),
                                           pa.array(near, pa.string())], names=["word", "n_near", "near_n", "near"])

    out: list[tuple] = []
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for (size, turns, _), group in groupby(rows, itemgetter(0, 1, 2)):
        rest, words, counts = zip(*(r[3:] for r in group))
        best: dict[int, tuple[int, int, str]] = {}
        for pair in neighbours(rest) if len(rest) > 1 else ():
            a, b = (words[x] for x in pair)
            if min(len(a), len(b)) == size and meet_here(a, b, size, turns):
                for x, y in (pair, pair[::-1]):
                    number, n, near = best.get(x, (0, 0, ""))
                    best[x] = (number + 1, *min((n, near), (-counts[y], words[y])))
        out += [(words[x], number, -n, near) for x, (number, n, near) in best.items()]
        if len(out) >= ROWS_OUT:
            yield table(out)
            out = []
    if out:
        yield table(out)


def _halve(rows: DataFrame) -> DataFrame:
    """Sends each row to the group with the same first half and to that with the same last half."""
    half = F.floor(F.col("open") / 2).cast("int")
    rest = F.col("rest")
    stay = F.length(rest) - half
    first = F.struct(F.concat("turns", F.lit("f")).alias("turns"), F.concat("shared", F.substring(rest, F.lit(1), half)).alias("shared"),
                     F.substring(rest, half + 1, stay).alias("rest"))
    last = F.struct(F.concat("turns", F.lit("l")).alias("turns"), F.concat("shared", F.substring(rest, stay + 1, half)).alias("shared"),
                    F.substring(rest, F.lit(1), stay).alias("rest"))
    return (rows.select("size", (F.col("open") - half).alias("open"), "word", "n", F.explode(F.array(first, last)).alias("to"))
            .select("size", "to.turns", "to.shared", "open", "to.rest", "word", "n"))


def near_words(vocabulary: DataFrame, *, least_length: int = 6, crowd: int = 100) -> DataFrame:
    """For each word of ``vocabulary`` (word, n; distinct words of ``least_length`` letters or more)
    that has near words: n_near, how many, and near and near_n, the most frequent one.

    A pair is looked for among the words as long as its shorter word and those one letter
    longer.  Groups of more than ``crowd`` words are halved again: with the shared half taken
    away, the rest of a pair again shares its first or last half."""
    ship_package_code()
    length = F.length("word")
    sizes = F.when(length > least_length, F.array(length, length - 1)).otherwise(F.array(length))
    groups = _halve(vocabulary.select("word", "n", F.explode(sizes).alias("size"))
                    .select("size", F.lit("").alias("turns"), F.lit("").alias("shared"), F.col("size").alias("open"), F.col("word").alias("rest"), "word", "n"))
    while True:
        crowded = groups.filter("open > 1").groupBy(*GROUP).count().filter(F.col("count") > crowd).select(*GROUP).checkpoint()
        if crowded.isEmpty():
            break
        groups = groups.join(crowded, GROUP, "left_anti").unionByName(_halve(groups.join(crowded, GROUP, "left_semi")))
    found = groups.select(*GROUP, "rest", "word", "n").repartition(*GROUP).sortWithinPartitions(*GROUP, "rest").mapInArrow(_search, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.least")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): follows forms to the last.  Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    moved = True
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        moved = not longer.filter("moved").isEmpty()
        links = longer.select("word", "root")
    return links


def words_of(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """One row for each word of each whole text, with the document's other columns and ``word``:
    a run of Latin letters, with A to Z in lower case.  Null and empty texts have none."""
    raw = F.col("_word")
    word = F.when(F.lower(raw) == raw, raw).otherwise(F.translate(raw, UPPER, LOWER))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    return (docs.select(*others, F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("_word"))
            .select(*others, word.alias("word")))


def spelling_variants(words: DataFrame, *, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words with the more frequent word that each is a variant of, from a table with one ``word``
    per occurrence, such as ``words_of`` gives.

    Words of ``least_length`` letters or more that occur ``least_count`` times or more take part.
    Near words differ by one inserted, deleted or replaced letter.  Returns word, form, root, n
    (occurrences), n_near and form_n: the form is the most frequent near word (of equals, the
    smallest) if it is at least ``times`` as frequent, else null; the root is the last of the
    forms that follow each other.

    Null words are left out, repeated rows count each time, other columns are not read, and an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = (words.select("word").filter(F.length("word") >= least_length)
                  .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).checkpoint())
    near = near_words(vocabulary, least_length=least_length)
    is_form = F.col("near_n") >= times * F.col("n")
    found = (vocabulary.join(near, "word", "left")
             .select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint())
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
