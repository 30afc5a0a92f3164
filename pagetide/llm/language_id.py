"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes, each
keeps its highest response, and a softmax layer turns these into languages.  A
filter holds one weight per position and byte value, so a response is a sum of
table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.workers import ship_package_code

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW bytes; the last row ends with the text, and a
    shorter text is padded with zeros."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    if len(data) < WINDOW:
        return np.pad(data, (0, WINDOW - len(data)))[None]
    full = len(data) // WINDOW
    rows = data[:full * WINDOW].reshape(full, WINDOW)
    return rows if full * WINDOW == len(data) else np.vstack([rows, data[-WINDOW:]])


@dataclass
class ByteNetwork:
    """``tables[k]`` holds a width-k filter bank: (position, byte, filter)."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window, and its place if ``where``."""
        best, places = [], []
        for width, table in self.tables.items():
            span = WINDOW - width + 1
            out = np.take(table[0], windows[:, :span], axis=0, mode="clip")
            for j in range(1, width):
                out += np.take(table[j], windows[:, j:j + span], axis=0, mode="clip")
            if where:
                places.append(out.argmax(1))
            best.append(out.max(1))
        return np.maximum(np.hstack(best), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.vstack([self.pooled(windows[at:at + 64])[0] for at in range(0, len(windows), 64)])
        return softmax(out @ self.weights + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], *, epochs: int = 6, batch: int = 128, rate: float = 0.1, seed: int = 1) -> ByteNetwork:
    """Stochastic gradient descent with AdaGrad steps.  Only the place where a filter
    responded most gets a gradient, so each step touches few table entries."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    tables = {k: rng.normal(0, 0.1, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS}
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, tables, rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    seen = {k: np.full_like(t, 1e-3) for k, t in tables.items()}
    seen_w, seen_b = np.full_like(net.weights, 1e-3), np.full_like(net.bias, 1e-3)

    def step(x: np.ndarray, past: np.ndarray, gradient: np.ndarray) -> None:
        past += gradient ** 2
        x -= rate * gradient / np.sqrt(past)

    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            x = windows[rows]
            features, places = net.pooled(x, where=True)
            error = softmax(features @ net.weights + net.bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (features > 0)
            step(net.weights, seen_w, features.T @ error)
            step(net.bias, seen_b, error.sum(0))
            for i, (width, place) in enumerate(zip(tables, places)):
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                gradient = np.zeros_like(tables[width])
                for j in range(width):
                    np.add.at(gradient[j], (np.take_along_axis(x, place + j, 1), np.arange(FILTERS)), own)
                step(tables[width], seen[width], gradient)
    return net


def fit(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        docs_per_language: int = 1000, windows_per_doc: int = 6) -> ByteNetwork | None:
    """Trains on a bounded sample: about ``docs_per_language`` labelled documents of each
    language, chosen by the hash of their id, and ``windows_per_doc`` windows from all over
    each text.  Without labelled text there is no network."""
    ship_package_code()
    usable = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for label, text in zip(rows["label"], rows["text"]):
                w = windows_of(text)
                out += [(label, x.tobytes()) for x in w[np.unique(np.linspace(0, len(w) - 1, windows_per_doc).astype(int))]]
            yield pd.DataFrame(out, columns=["label", "window"])

    sample = (usable.filter(draw < share[F.col(label_col)]).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
              .mapInPandas(cut, "label string, window binary").toPandas().sort_values(["label", "window"]))
    windows = np.frombuffer(b"".join(map(bytes, sample["window"])), np.uint8).reshape(-1, WINDOW)
    return train(windows, sample["label"].tolist())


def identify(docs: DataFrame, network: ByteNetwork | None, *, text_col: str = "text") -> DataFrame:
    """Adds lang_pred and its score, the mean probability over all windows of the text.

    A text that is null or has no letter gets ``und`` with score 1, as does every text
    without a network (score 0).  Input columns of these names are replaced; an empty
    table gives an empty result.
    """
    ship_package_code()
    shipped = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shipped.value
        for batch in texts:
            out = []
            for text in batch:
                if text is None or not LETTER.search(text):
                    out.append((UNDETERMINED, 1.0))
                elif net is None:
                    out.append((UNDETERMINED, 0.0))
                else:
                    mean = net.probabilities(windows_of(text)).mean(0)
                    out.append((net.languages[int(mean.argmax())], float(min(1.0, mean.max()))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    predict = predict.asNondeterministic()  # or a filter on the result would run the network again
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text_col)).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def held_out(id_col: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is kept from training, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold
