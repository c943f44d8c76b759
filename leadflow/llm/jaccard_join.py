"""Join of documents whose word shingles overlap, by the chosen-path method.

Every document is a set of shingles, embedded as ``TOKENS`` minhash tokens of which
two documents share about their Jaccard similarity. Starting from one bucket of all
sets, a bucket is split on randomly sampled tokens: every set goes to the bucket of
the value that it has for each sampled token, so that sets at the threshold meet in
about one child bucket on average and unlike sets part quickly. Buckets of up to
``SMALL_BUCKET`` sets are compared by brute force; larger ones are split further.
Independent runs repeat this until a pair at the threshold is missed with a
probability below ``1 - TARGET_RECALL``.

At scale:

- equal sets are collapsed first, so thousands of copies become one set;
- buckets emit trees of links, never all their pairs, and rows carry a 128-bit
  sketch instead of the text;
- the trees' connected components are candidate groups, inside which the exact
  similarity of every pair is counted from the texts, in blocks of bounded size.
  A large group is spread over many tasks and yields one row per document and
  block, so links are counted without being listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.llm.components import connected_components
from leadflow.llm.groups import count_links, spanning_links, whole_groups
from leadflow.llm.shingles import SHINGLE_WORDS, mix, shingle_hashes
from leadflow.session import checkpoint_root

THRESHOLD = 0.8
TARGET_RECALL = 0.9999
TOKENS = 128
SMALL_BUCKET = 2000
MAX_DEPTH = 6
BLOCK_DOCS = 500
BLOCK_CHARS = 8_000_000
# Sets at the threshold agree on 90% of the sketch's bits; 17 of 128 is 4.5 standard
# deviations away, so the sketch only spares clearly unlike sets the exact comparison.
SKETCH_SLACK = 4.5

_rng = np.random.default_rng(11)
_XOR = _rng.integers(0, 2**32, TOKENS, dtype=np.uint32)[:, None]
_TIMES = (_rng.integers(0, 2**32, TOKENS, dtype=np.uint32) | np.uint32(1))[:, None]

_SETS = "doc_id long, k0 long, k1 long, s0 long, s1 long, tokens binary"


def runs_needed(recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair at the threshold has met in a small bucket with this probability.

    A pair meets in a child bucket about once on average (a Poisson number), so one
    split separates it with probability 1/e in each run.
    """
    return math.ceil(math.log(1 - recall) / -1.0)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The ``TOKENS`` minhash values of a set of 64-bit hashes."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [((low[k : k + 4096] ^ _XOR) * _TIMES).min(axis=1) for k in range(0, low.size, 4096)]
    return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    hashes = shingle_hashes(text.as_py(), size)
                    if not hashes.size:
                        rows.append((doc, None, None, None, None, None))
                        continue
                    tokens = minhash(hashes)
                    bits = np.packbits((mix(tokens.astype(np.uint64)) & np.uint64(1)).astype(bool)).view(np.int64)
                    key = (int(mix(hashes).sum().view(np.int64)), int(mix(~hashes).sum().view(np.int64)))
                    rows.append((doc, *key, *bits.tolist(), tokens.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()], strict=True)],
                    ["doc_id", "k0", "k1", "s0", "s1", "tokens"],
                )

    return run


def _split(threshold: float):
    """Send every set to the children of its bucket: one for each sampled token, by the token's value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled: dict[int, np.ndarray] = {}
        ranks = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
        limit = np.uint64(int(2**64 / (threshold * TOKENS)))
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = batch.column(0).to_numpy()
            rows, keys = [], []
            for row, (path, tokens) in enumerate(zip(paths.tolist(), batch.column(4).to_pylist(), strict=True)):
                if path not in sampled:
                    if len(sampled) > 100_000:
                        sampled.clear()
                    seed = np.array([path], np.int64).view(np.uint64)
                    sampled[path] = np.flatnonzero(mix(ranks ^ mix(seed)) < limit)
                chosen = sampled[path]
                values = np.frombuffer(tokens, np.uint32)[chosen].astype(np.uint64)
                keys.append(mix(values ^ mix(ranks[chosen] ^ np.array([path], np.int64).view(np.uint64))))
                rows.append(np.full(chosen.size, row))
            taken = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), *taken.columns[1:]], batch.schema.names
            )

    return run


def _link_buckets(slack: int):
    """Compare the sets of every small bucket by their sketches; emit the trees of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in whole_groups(batches, "path"):
            docs, s0, s1 = (table.column(c).to_numpy() for c in ("doc_id", "s0", "s1"))
            a, b = [], []
            for k in np.flatnonzero(np.diff(edge) > 1).tolist():
                at, end = int(edge[k]), int(edge[k + 1])

                def near(i: int, rest: np.ndarray, at: int = at) -> np.ndarray:
                    apart = np.bitwise_count((s0[at + rest] ^ s0[at + i]).view(np.uint64)).astype(np.int16)
                    return apart + np.bitwise_count((s1[at + rest] ^ s1[at + i]).view(np.uint64)) <= slack

                for x, y in spanning_links(end - at, near):
                    a.append(docs[at + x])
                    b.append(docs[at + y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _candidate_links(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(a, b) links that join all sets which may reach ``threshold`` into common components."""
    agree = (1 + threshold) / 2
    slack = math.ceil(TOKENS * (1 - agree) + SKETCH_SLACK * math.sqrt(TOKENS * agree * (1 - agree)))
    row = "path long, doc_id long, s0 long, s1 long, tokens binary"
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(recall)).cast("long")))
    large = sets.select(runs.alias("path"), "doc_id", "s0", "s1", "tokens")
    links = None
    for depth in range(1, MAX_DEPTH + 1):
        split = large.transform(map_batches, _split(threshold), row)
        if depth == 1:
            # The tokens are needed again only below large buckets; they are joined back there.
            split = split.drop("tokens")
        split = split.checkpoint()
        sizes = split.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BUCKET)
        sizes = sizes.select("path").checkpoint()
        deeper = not sizes.isEmpty()
        small = split.join(sizes, "path", "left_anti") if deeper else split
        found = (
            small.select("path", "doc_id", "s0", "s1")
            .repartition("path")
            .sortWithinPartitions("path")
            .transform(map_batches, _link_buckets(slack), "a long, b long")
        )
        links = found if links is None else links.union(found)
        if not deeper:
            return links
        large = split.join(sizes, "path", "left_semi")
        if depth == 1:
            large = large.join(sets.select("doc_id", "tokens"), "doc_id").select("path", "doc_id", "s0", "s1", "tokens")
    # What still shares a bucket after MAX_DEPTH splits is alike: link it to one member; the exact count decides.
    first = large.groupBy("path").agg(F.min("doc_id").alias("b"))
    return links.union(large.join(first, "path").select(F.col("doc_id").alias("a"), "b"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set in ``left`` with every set in ``right``."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [x.size for x in (*left, *right)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a hash of one set only is in no intersection
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.concatenate(([False], column[1:] != column[:-1]))) if column.size else column
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(1, 8_000_000 // (len(left) + len(right)))
    for at in range(0, int(column[-1]) + 1 if column.size else 0, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(left) + len(right), min(width, int(column[hi - 1]) - at + 1)), np.float32)
        has[owner[lo:hi], column[lo:hi] - at] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def _alike(threshold: float, size: int):
    def alike(left: list[str], right: list[str]) -> np.ndarray:
        a = [shingle_hashes(t, size) for t in left]
        b = a if right is left else [shingle_hashes(t, size) for t in right]
        sizes = np.array([x.size for x in a])[:, None] + np.array([x.size for x in b])[None]
        return shared_counts(a, b) * (1 + threshold) >= threshold * sizes - 1e-6

    return alike


def jaccard_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id reachable
    by links, the document's own id if it has none) and ``n_links`` (other documents
    linked directly, copies included). Texts that are null or hold no word link with
    nothing. Rows with a null id have no row in the result; rows that repeat an id
    count as one document. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    sets = given.transform(map_batches, _sets(shingle_words), _SETS).checkpoint()
    worded = sets.where("k0 IS NOT NULL")
    classes = worded.groupBy("k0", "k1").agg(F.min("doc_id").alias("rep"), F.count_distinct("doc_id").alias("copies")).checkpoint()
    firsts = worded.join(classes.select("k0", "k1", "rep"), ["k0", "k1"]).where("doc_id = rep")
    firsts = firsts.select("doc_id", "s0", "s1", "tokens").dropDuplicates(["doc_id"])

    near = connected_components(_candidate_links(firsts, threshold, recall))
    copies = classes.groupBy(F.col("rep").alias("node")).agg(F.max("copies").alias("copies"))
    members = near.join(copies, "node").withColumnRenamed("node", "doc_id")
    texts = (
        given.join(members, "doc_id")
        .dropDuplicates(["doc_id"])
        .select(F.col("component").alias("group"), F.col("doc_id").alias("id"), "copies", F.col("text").alias("item"))
        .checkpoint()
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum(F.length("item")) / BLOCK_CHARS))
    counted = count_links(texts, blocks, _alike(threshold, shingle_words)).checkpoint()
    joined = connected_components(counted.select("id", "parent"))
    links = counted.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    found = (
        classes.join(links, "rep", "left")
        .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
        .select("k0", "k1", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        sets.select("doc_id", "k0", "k1")
        .join(found, ["k0", "k1"], "left")
        .groupBy("doc_id")
        .agg(F.coalesce(F.min("class_id"), "doc_id").alias("class_id"), F.coalesce(F.max("n_links"), F.lit(0)).cast("long").alias("n_links"))
    )
