"""Byte-level removal of repeated substrings by prefix-free parsing.

Rolling-hash triggers cut the corpus into phrases.  The distinct phrases are the
dictionary, their places in document order the parse.  Highly repetitive text
makes a small dictionary, and only the dictionary's suffixes are sorted.  A
suffix cut at ``size`` bytes never leaves its phrase, because phrases hold every
window of their trigger whole.  So the dictionary's suffix array, with ties in
the order of the parse, is the corpus order of all windows, and every suffix but
the first of a run of equal ones is a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.passages import Windows, remove_repeats
from pagetide.llm.rolling import text_hashes

SUFFIXES_AT_ONCE = 1 << 18


def _read(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _cutter(size: int):
    def cut(texts: list[bytes], places: list[np.ndarray], crowded: np.ndarray):
        joined = b"".join(texts)
        trigger, doc, start, count = places
        few = [p[~crowded] for p in places]
        yield few[0].astype(np.uint64), few, [joined[s:s + n + size - 1] for s, n in zip(few[2].tolist(), few[3].tolist())]
        if crowded.any():
            count = count[crowded].astype(np.int64)
            each = np.repeat(start[crowded].astype(np.int64), count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            windows = [joined[s:s + size] for s in each.tolist()]
            yield (text_hashes(windows),
                   [np.repeat(trigger[crowded], count), np.repeat(doc[crowded], count), each.astype(np.uint32), np.ones(len(each), places[3].dtype)],
                   windows)

    return cut


def _resolver(size: int):
    def resolve(places: list[np.ndarray], texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        trigger, doc, start, count = places
        count = count.astype(np.int64)
        at = np.cumsum(count + size - 1) - (count + size - 1)
        suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(texts, np.uint8), size)
        parse = np.lexsort((start, doc, trigger))
        total = np.cumsum(count[parse])
        # Phrases with one trigger stay together; slices of them bound the memory.
        ends = np.append(np.flatnonzero(np.diff(trigger[parse])) + 1, len(parse))
        owners, starts, begin = [], [], 0
        for i, end in enumerate(ends):
            if i + 1 < len(ends) and total[ends[i + 1] - 1] - (total[begin - 1] if begin else 0) <= SUFFIXES_AT_ONCE:
                continue
            rows, begin = parse[begin:end], end
            n = count[rows]
            owner = np.repeat(rows, n)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            text = np.ascontiguousarray(suffixes[at[owner] + offset]).view(f"V{size}").ravel()
            array = np.argsort(text, kind="stable")
            again = array[1:][text[array[1:]] == text[array[:-1]]]
            again.sort()
            owners.append(owner[again])
            starts.append(start[owner[again]].astype(np.int64) + offset[again])
        return np.concatenate(owners), np.concatenate(starts)

    return resolve


def _finish(texts: list[bytes], repeated) -> list[pa.Array]:
    joined = np.frombuffer(b"".join(texts), np.uint8)
    gone = repeated(len(joined))
    kept, removed, spans, at = [], [], [], 0
    for t in texts:
        mask = gone[at:at + len(t)]
        n = int(np.count_nonzero(mask))
        kept.append(joined[at:at + len(t)][~mask].tobytes() if n else t)
        removed.append(n)
        spans.append(int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[0]) if n else 0)
        at += len(t)
    return [pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]


def remove_repeated_substrings(docs: DataFrame, *, size: int = 100, id_col: str = "doc_id", text_col: str = "text",
                               part_bytes: int = 4 << 20) -> DataFrame:
    """Removes every byte covered by a ``size``-byte string that starts earlier in the corpus.

    Earlier means a smaller id, or the same document and an earlier start.  Texts
    are UTF-8 bytes; overlaps count; strings never cross documents and are judged on
    the input.  Returns all columns of ``docs`` with n_bytes, n_removed, n_spans
    (maximal removed runs) and ``kept``, the remaining bytes, which may cut a
    character in two.

    A null text is empty.  Texts shorter than ``size`` stay whole.  A null id comes
    after all others.  Rows that share an id are pieces of one document, in text
    order.  Input columns named like a new one are replaced.  An empty table gives
    an empty result.
    """
    windows = Windows(size, max(1, size * 3 // 10), True, _read, _cutter(size), _resolver(size))
    return remove_repeats(docs, windows, _finish, "n_bytes long, n_removed long, n_spans long, kept binary",
                          id_col=id_col, text_col=text_col, part_bytes=part_bytes)
