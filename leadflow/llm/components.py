"""Connected components of a large graph, by alternating star contractions.

Each round links every node's larger neighbours to its smallest neighbour (large
star), then every node's smaller neighbours to the smallest of them (small star).
The edges turn into stars around the smallest node of each component in a number
of rounds that grows with the logarithm of the graph, whatever its diameter. A
node with very many neighbours is reduced to its smallest one on each task before
the shuffle, so no task gathers a neighbour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root


def _smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """For each ``node``: the smallest of itself and its neighbours in ``other``."""
    return edges.groupBy(F.col(node).alias("hub")).agg(F.min(other).alias("low")).select("hub", F.least("hub", "low").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One large star and one small star; ``edges`` run from ``a`` to a smaller ``b``."""
    both = edges.union(edges.select("b", "a"))
    large = (
        both.where("b > a")
        .join(_smallest(both, "a", "b"), F.col("a") == F.col("hub"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )
    near = _smallest(large, "a", "b")
    moved = (
        large.join(near, F.col("a") == F.col("hub"))
        .where("b > low")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return near.select(F.col("hub").alias("a"), F.col("low").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two bigint columns, in any direction).

    ``component`` is the smallest node reachable. Loops and repeated edges are
    allowed; edges with a null end are ignored; no edges give no rows. Each round is
    checkpointed in the shared folder, so lost executors don't undo earlier rounds.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    now = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if mark == state:
            break
        state = mark
        now = _contract(now).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
