"""Groups of near-identical embedding vectors, by random-hyperplane sign hashing.

The signs of a vector's products with random hyperplanes agree for two vectors with
probability 1 - angle / pi each. Several hash tables, each keyed by a few such signs,
bring similar vectors into one bucket at least once with probability ``TARGET_RECALL``.
Within a bucket a 256-bit sign sketch spares clearly unlike vectors; the trees of what
remains give candidate groups, whose exact cosines are then computed in double
precision in bounded blocks. Equal vectors are collapsed before hashing.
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
from leadflow.llm.shingles import mix
from leadflow.session import checkpoint_root

THRESHOLD = 0.98
TARGET_RECALL = 0.9999
BUCKET_ROWS = 64  # the number of signs in a key grows with the table, to keep buckets about this small
SMALL_BUCKET = 2000
BLOCK_ROWS = 1000
SKETCH_BITS = 256
_ROW = "path long, id long, s0 long, s1 long, s2 long, s3 long"


def tables_needed(bits: int, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """Hash tables of ``bits`` signs after which a pair at the threshold was missed with probability 1 - recall."""
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - same))


def _hash(bits: int, tables: int):
    """Rows for every vector and table: the bucket's key and the sign sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
        salt = mix(np.arange(1, tables + 1, dtype=np.uint64))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, groups = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                sizes = np.diff(batch.column(2).offsets.to_numpy())
                for dim in np.unique(sizes).tolist():
                    rows = np.flatnonzero(sizes == dim)
                    if dim not in planes:
                        planes[dim] = np.random.default_rng(dim).standard_normal((dim, SKETCH_BITS + bits * tables))
                    vectors = batch.column(2).take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
                    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    signs = vectors @ planes[dim] > 0
                    sketch = np.packbits(signs[:, :SKETCH_BITS], axis=1).view(np.int64)
                    keys = signs[:, SKETCH_BITS:].reshape(-1, tables, bits) @ weights
                    keys = mix(mix(keys ^ salt) ^ groups[rows].view(np.uint64)[:, None])
                    columns = [keys.ravel().view(np.int64), np.repeat(ids[rows], tables)]
                    columns += [np.repeat(s, tables) for s in sketch.T]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "id", "s0", "s1", "s2", "s3"])

    return run


def _link_buckets(slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in whole_groups(batches, "path"):
            ids = table.column("id").to_numpy()
            sketch = np.stack([table.column(f"s{k}").to_numpy().view(np.uint64) for k in range(4)], axis=1)
            a, b = [], []
            for k in np.flatnonzero(np.diff(edge) > 1).tolist():
                rows = sketch[edge[k] : edge[k + 1]]
                own = ids[edge[k] : edge[k + 1]]
                for x, y in spanning_links(
                    len(rows), lambda i, rest, rows=rows: np.bitwise_count(rows[rest] ^ rows[i]).sum(axis=1) <= slack
                ):
                    a.append(own[x])
                    b.append(own[y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _alike(threshold: float):
    def unit(rows: list) -> np.ndarray:
        rows = np.array(rows, np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of huge or tiny values stay finite
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    return lambda left, right: unit(left) @ unit(right).T >= threshold


def embedding_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more, and group them.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is
    the vector itself). Vectors with a null label, and those that are null, empty, zero
    or hold a null or non-finite component, link with nothing; so do vectors of
    different lengths. Rows with a null id are left out, rows that repeat an id count as
    one vector, and further columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("item"), F.col(label_col).alias("label")
    ).where("id IS NOT NULL")
    usable = given.where(
        "label IS NOT NULL AND size(item) > 0 AND forall(item, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(item, x -> x != 0)"
    )
    keyed = usable.select("id", "item", F.xxhash64("label", F.size("item")).alias("family"), F.xxhash64("label", "item").alias("k0"), F.hash("item", "label").alias("k1"))
    classes = keyed.groupBy("k0", "k1").agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies")).checkpoint()
    firsts = keyed.join(classes, ["k0", "k1"]).where("id = rep").select("id", "family", "item", "copies").dropDuplicates(["id"]).checkpoint()

    bits = max(10, math.ceil(math.log2(max(1, firsts.count()) / BUCKET_ROWS)))
    hashed = firsts.select("id", "family", "item").transform(map_batches, _hash(bits, tables_needed(bits, threshold, recall)), _ROW).checkpoint()
    apart = math.acos(threshold) / math.pi
    slack = math.ceil(SKETCH_BITS * apart + 5 * math.sqrt(SKETCH_BITS * apart * (1 - apart)))
    large = hashed.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("b")).where(F.col("n") > SMALL_BUCKET).select("path", "b").checkpoint()
    small = hashed.join(large, "path", "left_anti")
    links = small.repartition("path").sortWithinPartitions("path").transform(map_batches, _link_buckets(slack), "a long, b long")
    # Members of a bucket too large to compare in one task all link to one of them; the exact count decides.
    links = links.union(hashed.join(large, "path").select(F.col("id").alias("a"), "b"))

    members = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group")).join(firsts, "id")
    counted = count_links(members.select("group", "id", "copies", "item"), F.ceil(F.count("*") / BLOCK_ROWS), _alike(threshold)).checkpoint()
    joined = connected_components(counted.select("id", "parent")).withColumnRenamed("node", "rep")
    found = (
        classes.join(counted.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
        .join(joined, "rep", "left")
        .select("k0", "k1", F.coalesce("component", "rep").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    per_vector = keyed.select("id", "k0", "k1").join(found, ["k0", "k1"]).select("id", "component", "links")
    return (
        given.select("id", F.lit(None).cast("long").alias("component"), F.lit(0).cast("long").alias("links"))
        .union(per_vector)
        .groupBy("id")
        .agg(F.max("links").alias("n_links"), F.coalesce(F.min("component"), "id").alias("component_id"))
        .select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))
    )
