"""Exact comparison inside groups of any size, in blocks that bound every task.

Similarity joins first find candidate groups cheaply; ``count_links`` then compares
all members of each group. A group of k blocks makes k (k + 1) / 2 units (each block
with itself, and each two blocks with each other), so a very large group is spread
over many tasks, and a unit returns one row per linked member, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups only, with the row numbers where groups start and end.

    The batches come sorted by the bigint column ``key``. At most one group and one
    batch are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            first = batch.slice(0, last)
            if held and last == 0:
                yield _bounded(held, key)
            else:
                yield _bounded([*held, first], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _bounded(held, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))


def spanning_links(n: int, near) -> Iterator[tuple[int, int]]:
    """Pairs (new, found from) that join rows 0 to n - 1 into the trees that ``near`` implies.

    ``near(i, rest)`` tells which of the rows ``rest`` are linked with row ``i``.
    At most n - 1 pairs come out, however many rows are alike.
    """
    rest = np.arange(n)
    while rest.size:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and rest.size:
            at = queue.pop()
            hit = near(at, rest)
            for new in rest[hit].tolist():
                yield new, at
                queue.append(new)
            rest = rest[~hit]


def count_links(members: DataFrame, blocks: Column, alike: Callable[[list, list], np.ndarray]) -> DataFrame:
    """Count each member's links within its group.

    ``members`` has columns ``group``, ``id``, ``copies`` and ``item``; ``blocks`` is an
    aggregate that says into how many blocks a group is cut. ``alike`` takes two lists
    of items and returns a boolean matrix. The result has, per unit, a row for each
    linked member: ``id``, ``links`` (weighted by copies) and ``parent``, a linked member
    nearer to the root of the unit's tree of links (null for the root).
    """
    sized = members.groupBy("group").agg(F.greatest(blocks, F.lit(1)).cast("int").alias("blocks"))
    placed = (
        members.join(sized, "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
            F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
            "id",
            "copies",
            "item",
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in whole_groups(batches, "unit"):
            ids, copies, sides = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
            items, out = table.column("item").chunk(0), []
            for at, end in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
                side = sides[at:end]
                alone = not side.any()
                left = np.flatnonzero(side < 2)
                right = left if alone else np.flatnonzero(side == 2)
                if end - at < 2 or not (left.size and right.size):
                    continue
                rows = items.slice(at, end - at).to_pylist()
                found = alike(rows, rows) if alone else alike([rows[k] for k in left], [rows[k] for k in right])
                linked = np.zeros((end - at, end - at), bool)
                linked[np.ix_(left, right)] = found
                linked |= linked.T
                np.fill_diagonal(linked, False)
                links = linked @ copies[at:end]
                parent = dict(spanning_links(end - at, lambda i, rest, linked=linked: linked[i, rest]))
                out += [
                    (ids[at + k], links[k], ids[at + parent[k]] if k in parent else None)
                    for k in np.flatnonzero(links).tolist()
                ]
            if out:
                columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "parent"])

    # Several units meet in one partition, sorted; each is read on its own.
    return (
        placed.repartition("unit").sortWithinPartitions("unit").transform(map_batches, run, "id long, links long, parent long")
    )
