"""Exact Jaccard join of texts on word shingles by universe partitioning.

Two sets with Jaccard likeness t or more differ in at most H tokens, and H follows
from their sizes.  So for each band of sizes the universe of tokens is hashed into
segments, enough that two such sets must agree on one of them, or on one of them but
for a single token.  Sets that share a segment's hash are candidates.  Which segments
also index their one-deletion neighbours is chosen by expected cost.

Equal sets are one node of the graph, so copies cost nothing beyond the first.  A counting
filter first sets aside sets that can't have a partner: those with more tokens that no
other set has, among a share of the universe, than a similar set could lack.

Segments with several tokens hardly ever agree by chance: what they connect is
searched together.  Segments with few tokens, or none, often do, and are searched one
by one, or they would chain unrelated texts.  Each search is exact, and runs by pairs
of blocks where many sets meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.components import connected_components
from pagetide.llm.rolling import Sums, mix, pack, unpack, words
from pagetide.sources.store import ensure_checkpoint_dir
from pagetide.workers import ship_package_code

SHARED = 0.4  # chance that a token of a set is also in an unrelated candidate
FALSE_COST = 0.05  # cost of one wrong candidate, in signatures
FEW = 4  # tokens below which a segment may agree by chance
CLASSES = 256
BLOCK_DOCS = 2000
PACKED = "bucket int, data binary, nodes binary"


def _by_bucket(hashes: np.ndarray, buckets: int, arrays: tuple[np.ndarray, ...], nodes: bytes) -> pa.RecordBatch:
    """Rows of PACKED: the arrays' entries that fall in each bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, starts = np.unique(bucket[order], return_index=True)
    data = [pack(*(a[x] for a in arrays)) for x in np.split(order, starts[1:])] if len(keys) else []
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(data, pa.binary()), pa.array([nodes] * len(keys), pa.binary())], names=["bucket", "data", "nodes"])


def shingles(text: bytes, length: int) -> np.ndarray:
    """Distinct hashes of the runs of ``length`` words of a text, A-Z lower-cased.  A shorter
    text is one run; a text without words has none."""
    hashes = words(text.lower())[1]
    if not len(hashes):
        return hashes
    found = np.sort(Sums(hashes).grams(min(length, len(hashes))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def set_hash(tokens: np.ndarray) -> int:
    """Order-free signed hash of a set."""
    return int(mix(np.array([mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]) + np.uint64(len(tokens))).view(np.int64)[0])


def band(size: int, percent: int) -> int:
    """Sizes of sets that reach the likeness lie in the same band or in neighbouring ones."""
    return int(math.log(size) / -math.log(percent / 100) + 1e-9)


def allocate(level: int, percent: int, docs: int) -> tuple[int, int]:
    """(segments, how many of them index one-deletion neighbours) for bands ``level`` and ``level + 1``.

    An exact segment absorbs one difference, one with deletions two, and together they must
    absorb one more than two similar sets can have.  Deletions cost a signature per token
    but leave fewer and longer segments, which fewer unrelated sets share."""
    ratio = percent / 100
    largest = [math.floor(ratio ** -(level + k) * (1 + 1e-6)) + 1 for k in (1, 2)]
    needed = math.floor((1 - ratio) / (1 + ratio) * sum(largest) + 1e-6) + 1
    typical = ratio ** -(level + 1)

    def cost(deleting: int) -> float:
        length = typical / (needed - deleting)
        exact = needed - 2 * deleting
        signatures = exact + deleting * (length + 1)
        return signatures + FALSE_COST * docs * (exact * SHARED ** length + deleting * (length + 1) * SHARED ** max(1, length - 1))

    deleting = min(range(needed // 2 + 1), key=cost)
    return needed - deleting, deleting


def signatures(tokens: np.ndarray, level: int, segments: int, deleting: int) -> np.ndarray:
    """Hashes of a set's segments, and of the one-deletion neighbours of the first ``deleting``.

    The lowest bit tells that the segment has few tokens."""
    spread = mix(tokens + np.uint64(0x632BE59BD9B4E019))
    segment = ((spread >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    value = mix(spread)
    sums = np.zeros(segments, np.uint64)
    np.add.at(sums, segment, value)
    counts = np.bincount(segment, minlength=segments)
    salt = mix(np.arange(segments, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(level + 1))
    hashes, few = [mix(sums ^ salt)], [counts < FEW]
    if deleting:
        own = segment < deleting
        hashes.append(mix((sums[segment[own]] - value[own]) ^ salt[segment[own]]))
        few.append(counts[segment[own]] - 1 < FEW)
    return np.concatenate(hashes) & ~np.uint64(1) | np.concatenate(few).astype(np.uint64)


def sketch(tokens: np.ndarray) -> bytes:
    """How many of a set's tokens fall in each hash class, up to 255.  Sketches differ by no more
    than their sets do."""
    return np.minimum(np.bincount((tokens % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES), 255).astype(np.uint8).tobytes()


def may_link(root: np.ndarray, size: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Marks sets whose sketch allows a link to a set of another root."""
    counts = sketches.astype(np.int16)
    found = np.zeros(len(root), bool)
    roots, members = np.unique(root, return_counts=True)
    for r in np.delete(roots, members.argmax()):
        others = np.flatnonzero(root != r)
        for i in np.flatnonzero(root == r):
            apart = np.abs(counts[others] - counts[i]).sum(1)
            near = apart * (100 + percent) <= (100 - percent) * (size[others] + size[i])
            found[i] |= near.any()
            found[others[near]] = True
    return found


def similar_groups(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets connected by likeness: each set is compared
    with those not reached yet."""
    lengths = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    mask = np.zeros(int(tokens.max()) + 1, bool)
    left, links, queue = np.arange(len(sets)), [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            if not len(left):
                break
            pool = np.concatenate([tokens[starts[i]:starts[i] + lengths[i]] for i in left])
        i = queue.pop()
        if not len(left):
            break
        own = tokens[starts[i]:starts[i] + lengths[i]]
        mask[own] = True
        common = np.add.reduceat(mask[pool].astype(np.int64), np.cumsum(lengths[left]) - lengths[left])
        mask[own] = False
        near = 100 * common >= percent * (lengths[i] + lengths[left] - common)
        if near.any():
            links += [(i, int(j)) for j in left[near]]
            queue += left[near].tolist()
            pool = pool[np.repeat(~near, lengths[left])]
            left = left[~near]
    return links


def link_similar(docs: DataFrame, *, length: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = 32 << 20) -> DataFrame:
    """The id of every document with n_shingles and component_id, the smallest id that links lead
    to, its own included.

    Two documents link when their sets of ``length``-word shingles share ``percent`` or more of
    their union.  Shingles are compared by 64-bit hashes.

    A null text, or one without words, links with nothing and is its own component.
    Equal texts link.  A null id is never the smallest unless the component has no other.
    Rows that share an id stay rows of their own.  Other columns are not read; an empty
    table gives an empty result.
    """
    ship_package_code()
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    share = np.uint64(min(1.0, 1.3 * (1 - percent / 100)) * (1 << 32))

    def sampled(tokens: np.ndarray) -> np.ndarray:
        """The set's tokens in a fixed share of the universe."""
        return tokens[tokens & np.uint64(0xFFFFFFFF) < share]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t or b"", length) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(t or b"") for t in batch["text"].to_pylist()], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([len(sampled(s)) for s in sets], pa.int64()), pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64())],
                                             names=["id", "bytes", "n", "sampled", "node"])

    nodes = texts.mapInArrow(describe, "id long, bytes long, n long, sampled long, node long").checkpoint()
    total = nodes.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sampled tokens with the sets that have them, packed by bucket."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                found = {}
                for text in batch["text"].slice(at, 2000).to_pylist():
                    tokens = shingles(text or b"", length)
                    if len(tokens) and (node := set_hash(tokens)) not in found:
                        found[node] = sampled(tokens)
                if found:
                    tokens = np.concatenate(list(found.values()))
                    owner = np.repeat(np.arange(len(found), dtype=np.uint16), [len(t) for t in found.values()])
                    yield _by_bucket(tokens >> np.uint64(32), buckets, (tokens, owner), np.array(list(found), np.int64).tobytes())

    def in_company(rows: pa.Table) -> pa.Table:
        """How many of a bucket's tokens each set shares with another, packed by bucket of the set."""
        tokens, nodes = [], []
        for data, own in zip(rows["data"].to_pylist(), rows["nodes"].to_pylist()):
            token, owner = unpack(data, np.uint64, np.uint16)
            tokens.append(token)
            nodes.append(np.frombuffer(own, np.int64)[owner])
        tokens, nodes = np.concatenate(tokens), np.concatenate(nodes)
        order = np.lexsort((nodes, tokens))
        tokens, nodes = tokens[order], nodes[order]
        # A set that is in several batches brings its tokens several times.
        same = tokens[1:] == tokens[:-1]
        fresh = np.concatenate(([True], ~same | (nodes[1:] != nodes[:-1])))
        tokens, nodes = tokens[fresh], nodes[fresh]
        same = np.concatenate(([False], tokens[1:] == tokens[:-1], [False]))
        node, count = np.unique(nodes[same[1:] | same[:-1]], return_counts=True)
        return pa.Table.from_batches([_by_bucket(node.view(np.uint64), buckets, (node, count.astype(np.uint32)), b"")])

    def add_up(rows: pa.Table) -> pa.Table:
        found = [unpack(x, np.int64, np.uint32) for x in rows["data"].to_pylist()]
        node, at = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
        return pa.table({"node": node, "shared": np.bincount(at, np.concatenate([x[1] for x in found])).astype(np.int64)})

    shared = (texts.mapInArrow(sample, PACKED).groupBy("bucket").applyInArrow(in_company, PACKED)
              .groupBy("bucket").applyInArrow(add_up, "node long, shared long"))
    first = nodes.filter("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.max("n").alias("n"), F.max("sampled").alias("sampled"))
    alone = F.col("sampled") - F.coalesce("shared", F.lit(0))
    hopeful = first.join(shared, "node", "left").filter(alone * 100 <= (100 - percent) * F.col("n")).select("node", "least")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t or b"", length) for t in batch["text"].to_pylist()]
            same = [i for i, (s, n) in enumerate(zip(sets, batch["node"].to_pylist())) if len(s) and set_hash(s) == n]
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(same, pa.int64())), pa.array([len(sets[i]) for i in same], pa.int64()),
                                              pa.array([sets[i].tobytes() for i in same], pa.binary()), pa.array([sketch(sets[i]) for i in same], pa.binary())],
                                             names=["node", "n", "tokens", "sketch"])

    sets = (hopeful.join(texts, hopeful["least"].eqNullSafe(texts["id"])).select("node", "text")
            .mapInArrow(tokens_of, "node long, n long, tokens binary, sketch binary").checkpoint())
    ratio = -math.log(percent / 100)
    population = {r[0]: r[1] for r in sets.groupBy(F.floor(F.log("n") / ratio + 1e-9)).count().collect()}
    plan = {g: allocate(g, percent, population.get(g, 0) + population.get(g + 1, 0)) for k in population for g in (k - 1, k)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Signatures of the sets, packed by bucket."""
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found, owners = [], []
                for node, data in zip(batch["node"].slice(at, 1000).to_pylist(), batch["tokens"].slice(at, 1000).to_pylist()):
                    tokens = np.frombuffer(data, np.uint64)
                    for level in (band(len(tokens), percent) - 1, band(len(tokens), percent)):
                        found.append(signatures(tokens, level, *plan[level]))
                        owners.append(np.full(len(found[-1]), node, np.int64))
                found = np.concatenate(found)
                yield _by_bucket(found >> np.uint64(1), buckets, (found, np.concatenate(owners)), b"")

    def match(rows: pa.Table) -> pa.Table:
        """Sets that share a signature: joined to the smallest of them, or, where segments
        have few tokens, listed under the signature."""
        found = [unpack(x, np.uint64, np.int64) for x in rows["data"].to_pylist()]
        signature, node = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        fresh = np.concatenate(([True], (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])))
        signature, node = signature[fresh], node[fresh]
        first = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
        size = np.diff(np.append(first, len(node)))
        least, shared = np.repeat(node[first], size), np.repeat(size > 1, size)
        few = (signature & np.uint64(1)).astype(bool)
        joined = np.unique(np.stack([node, least], 1)[shared & ~few & (node != least)], axis=0)
        listed = np.stack([node, signature.view(np.int64)], 1)[shared & few]
        return pa.table({"a": pa.array(np.concatenate([joined[:, 0], listed[:, 0]])), "b": pa.array(np.concatenate([joined[:, 1], listed[:, 1]])),
                         "few": pa.array(np.arange(len(joined) + len(listed)) >= len(joined))})

    found = sets.mapInArrow(index, PACKED).groupBy("bucket").applyInArrow(match, "a long, b long, few boolean").checkpoint()
    joined = connected_components(found.filter("not few").select("a", "b"))
    # A short segment matters only where it meets sets that aren't searched together anyway, and
    # then only for those that may be similar.
    listed = (found.filter("few").select(F.col("a").alias("node"), F.col("b").alias("segment"))
              .join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")))
    apart = listed.groupBy("segment").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")

    def possible(rows: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, CLASSES)
        kept = may_link(rows["root"].to_numpy(), rows["n"].to_numpy(), sketches, percent)
        return rows.select(["node", "segment"]).filter(pa.array(kept)).rename_columns(["node", "root"])

    short = (listed.join(apart, "segment", "left_semi").join(sets.select("node", "n", "sketch"), "node")
             .groupBy("segment").applyInArrow(possible, "node long, root long"))
    together = joined.unionByName(short).checkpoint()
    sizes = together.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    placed = (together.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .join(sets.select("node", "tokens"), "node"))
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "tokens"))

    def verify(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_pylist()
        chosen = list({n: i for i, n in enumerate(node)}.values())
        data = rows["tokens"].to_pylist()
        links = similar_groups([np.frombuffer(data[i], np.uint64) for i in chosen], percent)
        return pa.table({"a": pa.array([node[chosen[i]] for i, _ in links], pa.int64()), "b": pa.array([node[chosen[j]] for _, j in links], pa.int64())})

    linked = connected_components(pairs.groupBy("root", "low", "high").applyInArrow(verify, "a long, b long"))

    # Every set is in its linked component or alone; the smallest id of a component names it.
    rooted = first.join(linked, "node", "left").select(F.col("node").alias("_node"), "least", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("_node", "component_id")
    return (nodes.join(named, nodes["node"] == named["_node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
