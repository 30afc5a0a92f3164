"""Word-level removal of repeated passages with prefix-partitioned suffix trees.

Suffixes start at every word and are cut at ``size`` words.  Those whose phrase
was met in one context only are settled before (see ``passages``).  The others
are dealt to tasks by a prefix: the first few words, or more of them where a
beginning is crowded.  Within a task, groups that are still too large for one
tree are split again by their next word.  In a subtree, an internal node at
least ``size`` words deep is a repeated passage, and its smallest document owns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.passages import Windows, remove_repeats
from pagetide.llm.rolling import text_hashes, words

SHORT_PREFIX = 4
SUFFIXES_PER_TREE = 20_000


def _read(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes = [words(t)[1] for t in texts]
    return np.concatenate(hashes), np.cumsum([len(h) for h in hashes])


def _cutter(size: int):
    def cut(texts: list[bytes], places: list[np.ndarray], crowded: np.ndarray):
        found = [w for t in texts for w in t.split()]
        trigger, doc, start, count = places
        count = count.astype(np.int64)
        each = np.repeat(start.astype(np.int64), count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        long = np.repeat(crowded, count)
        prefixes = [b" ".join(found[s:s + (size if many else SHORT_PREFIX)]) for s, many in zip(each.tolist(), long.tolist())]
        yield (text_hashes(prefixes),
               [np.repeat(trigger, count), np.repeat(doc, count), each.astype(np.uint32), np.ones(len(each), places[3].dtype)],
               [b" ".join(found[s:s + size]) + b"\n" for s in each.tolist()])

    return cut


def deep_nodes(suffixes: list[bytes], size: int, most: int = SUFFIXES_PER_TREE) -> Iterator[list[int]]:
    """Leaves below each internal node that is ``size`` words deep or deeper.

    Groups of more than ``most`` suffixes are split by one more word of prefix,
    until they fit or all their ``size`` words are equal."""
    groups = [(0, range(len(suffixes)))]
    while groups:
        depth, members = groups.pop()
        if len(members) > most and depth < size:
            longer: dict[bytes, list[int]] = {}
            for i in members:
                longer.setdefault(b" ".join(suffixes[i].split(b" ", depth + 1)[:depth + 1]), []).append(i)
            groups += [(depth + 1, m) for m in longer.values() if len(m) > 1]
            continue
        leaves = sorted(members, key=suffixes.__getitem__)
        node = leaves[:1]
        for i in leaves[1:]:
            if suffixes[i] != suffixes[node[0]]:
                if len(node) > 1:
                    yield node
                node = []
            node.append(i)
        if len(node) > 1:
            yield node


def _resolver(size: int):
    def resolve(places: list[np.ndarray], texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        doc = places[1].tolist()
        again = []
        for node in deep_nodes(texts.split(b"\n")[:-1], size):
            owner = min(doc[i] for i in node)
            again += [i for i in node if doc[i] != owner]
        again = np.array(sorted(again), np.int64)
        return again, places[2][again].astype(np.int64)

    return resolve


def _finish(texts: list[bytes], repeated) -> list[pa.Array]:
    found = [t.split() for t in texts]
    gone = repeated(sum(map(len, found)))
    kept, removed, at = [], [], 0
    for w in found:
        mask = gone[at:at + len(w)]
        at += len(w)
        removed.append(int(np.count_nonzero(mask)))
        kept.append(b" ".join([w[i] for i in np.flatnonzero(~mask).tolist()] if removed[-1] else w))
    return [pa.array([len(w) for w in found], pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, *, size: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             part_bytes: int = 2 << 20) -> DataFrame:
    """Removes every word covered by ``size`` consecutive words that also start in a document
    with a smaller id.

    Words are what stands between ASCII white space, unchanged.  Windows are judged
    on the input.  Returns all columns of ``docs`` with n_words, n_removed and
    ``kept``, the remaining words joined by one space.

    A null text has no words.  Texts with fewer than ``size`` words stay whole.  A
    null id comes after all others.  Rows that share an id are pieces of one
    document and don't remove each other's words.  Input columns named like a new
    one are replaced.  An empty table gives an empty result.
    """
    windows = Windows(size, max(1, size * 2 // 5), False, _read, _cutter(size), _resolver(size))
    return remove_repeats(docs, windows, _finish, "n_words long, n_removed long, kept string",
                          id_col=id_col, text_col=text_col, part_bytes=part_bytes)
