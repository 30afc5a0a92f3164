"""Token counts with a cache keyed by the digests of text and tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.workers import kept_in_worker, ship_package_code

CACHE = "tokenizer string, digest binary, n_tokens long"
REMEMBERED = 400_000
TEXTS = 500  # that a worker gets at a time
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class WordCounter:
    """Counts tokens of texts, remembering words for tokenizers that never join them.

    A tokenizer that drops white space encodes every word alone, so a text's count is
    the sum over its words, and most words were seen before."""

    def __init__(self, kind: str, model: bytes):
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor
            processor = SentencePieceProcessor(model_proto=model)
            self._whole = lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]
            self._alone = False
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._whole = lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._alone = drops_white_space(json.loads(model))
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self._alone:
            return self._whole(texts)
        words = [t.replace("\n", " ").split(" ") for t in texts]
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        known[""] = 0
        fresh = list({w for x in words for w in x if w not in known})
        # "word." is the word and one mark; most words then are known already.
        bare = [w[:-1] if w[-1] in ".," and w[:-1].isalpha() else w for w in fresh]
        missing = list({w for w in bare if w not in known})
        for at in range(0, len(missing), 10_000):
            known.update(zip(missing[at:at + 10_000], self._whole(missing[at:at + 10_000])))
        for w, b in zip(fresh, bare):
            if b is not w:
                known[w] = known[b] + self._mark(w[-1])
        return [sum(map(known.__getitem__, x)) for x in words]

    def _mark(self, mark: str) -> int:
        if mark not in self._known:
            self._known[mark] = self._whole([mark])[0]
        return self._known[mark]


def drops_white_space(spec: dict) -> bool:
    """Whether a tokenizer file splits texts into pieces without white space, and splits
    letters from punctuation, so that words can be counted one by one."""
    step = spec.get("pre_tokenizer") or {}
    steps = step.get("pretokenizers", [step])
    first = steps[0] if steps else {}
    pattern = (first.get("pattern") or {}).get("Regex")
    normal = spec.get("normalizer") or {}
    kinds = {n.get("type") for n in normal.get("normalizers", [normal])}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) and not regex.search(r"\s", t["content"]) for t in spec.get("added_tokens", []))
    return bool(first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and pattern and plain
                and spec.get("post_processor") is None and kinds <= {None, "NFC", "NFKC", "Replace", "Lowercase"}
                and regex.findall(pattern, "ab, c.\n d") == ["ab", ",", "c", ".", "d"])


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, *, text_col: str = "text") -> DataFrame:
    """Adds n_bytes (UTF-8) and n_tokens of each whole text.

    Counts come from the Parquet table at ``cache_dir``, by the digest of the text and
    that of the tokenizer file.  Texts not found there are encoded, each distinct one
    once, and appended.  A run that stops before appending leaves the table as it was;
    runs at the same time may append a text twice, which changes nothing.

    A null text is empty and has no tokens.  No special tokens are added, and special
    strings inside texts are read as the library does by default.  Input columns
    named like a new one are replaced; an empty table gives an empty result.
    """
    ship_package_code()
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    model = path.read_bytes()
    version = hashlib.sha256(model).hexdigest()
    shipped = spark.sparkContext.broadcast(model)
    kind = path.suffix

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(version, lambda: WordCounter(kind, shipped.value))
        for batch in batches:
            counts = counter.count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts)), batch["digest"].cast(pa.binary()), pa.array(counts, pa.int64())],
                                             names=["tokenizer", "digest", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache_dir).filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = docs.select(digest.alias("digest"), text.alias("text")).join(cached(), "digest", "left_anti").dropDuplicates(["digest"])
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, TEXTS)
    try:
        misses.mapInArrow(encode, CACHE).write.mode("append").parquet(cache_dir)
    finally:
        spark.conf.set(BATCH_ROWS, before)

    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    found = cached().withColumnRenamed("digest", "_digest")
    return (docs.select(*[F.col(f"`{c}`") for c in kept], F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("_key"))
            .join(found, F.col("_key") == F.col("_digest")).select(*[F.col(f"`{c}`") for c in kept], "n_bytes", "n_tokens"))
