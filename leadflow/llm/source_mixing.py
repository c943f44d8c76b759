"""Interleave the documents of many sources so that every stretch holds the target mix.

Each source's documents are cut into blocks of equal size, and one block is read per
turn. By its target, a source is read at a constant rate until it runs out; the others
then go on at rates scaled up. This gives the time at which each block should begin and
end. The blocks are scheduled as in proportionate-fair ("Pfair") scheduling: a block may
not be read before the turn in which it should begin and must be read by the turn in
which it should end; at every turn, the released block with the earliest deadline goes
next. So at any point each source is less than one block away from its target share.

The schedule takes a few microseconds per block of 65,536 characters and is passed on in
pieces of ``PIECE`` turns, so its memory doesn't grow with the data.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.prefix import running_totals
from leadflow.session import checkpoint_root

BLOCK_CHARS = 1 << 16
SMOOTHING = 0.5
PIECE = 1_000_000
_NEAR = 1e-6  # of a turn; keeps rounding errors from moving a time that is a whole turn


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """The (source, block) read at every turn, for sources with these numbers of blocks and weights."""
    # After "work" w, a source has read weight * w blocks, or all that it has.
    ends = sorted((n / w, n, w) for n, w in zip(blocks, weights, strict=True) if n > 0)
    marks = [end for end, _, _ in ends]
    read = [0, *accumulate(n for _, n, _ in ends)]
    rates = [*accumulate((w for _, _, w in reversed(ends)), initial=0.0)][::-1]

    def time(s: int, block: int) -> float:
        work = block / weights[s]
        k = bisect_right(marks, work)
        return read[k] + rates[k] * work

    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n > 0]  # (release, source, block)
    ready: list[tuple[int, int, int, float]] = []  # (deadline, source, block, end)
    for turn in range(read[-1]):
        while waiting and (waiting[0][0] <= turn or not ready):
            _, s, i = heapq.heappop(waiting)
            end = time(s, i + 1)
            heapq.heappush(ready, (math.ceil(end - _NEAR), s, i, end))
        _, s, i, end = heapq.heappop(ready)
        yield s, i
        if i + 1 < blocks[s]:
            heapq.heappush(waiting, (math.floor(end + _NEAR), s, i + 1))


def _turns(spark: SparkSession, blocks: list[int], weights: list[float]) -> DataFrame:
    """The schedule as a table of ``lane``, ``block`` and ``turn``, to be joined to the documents."""
    planned, begin, table = schedule(blocks, weights), 0, None
    total = sum(blocks)
    while table is None or begin < total:
        piece = np.array(list(islice(planned, PIECE)), np.int64).reshape(-1, 2)
        turns = np.arange(begin, begin + len(piece))
        rows = spark.createDataFrame(pa.table({"lane": piece[:, 0], "block": piece[:, 1], "turn": turns}))
        if total > PIECE:
            rows = rows.checkpoint()
        table = rows if table is None else table.union(rows)
        begin += len(piece)
    return F.broadcast(table) if total <= PIECE else table.hint("merge")


def mixed_order(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Say at which turn each document is read, so that every stretch holds the target mix.

    ``weights`` maps sources to their target shares; without it, all sources get shares in
    proportion to the square root of their size. Sources that ``weights`` doesn't name
    share the smallest given weight by the same rule. Documents without a source count
    as one more source.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (characters plus 1),
    ``block`` (number within its source), ``turn`` and ``place`` (characters of the source
    before it); read in the order of turn, then place. No document is dropped or
    repeated. Null texts count as empty, null and repeated ids are kept, and an empty
    table gives no rows. A document longer than a block takes its source's next turns
    as well.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        (F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
    )
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    checkpoint_root(docs.sparkSession)
    # One row per source; the order of the names makes the numbers the same in every run.
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).toArrow().to_pylist()
    sources.sort(key=lambda r: (r["source"] is not None, r["source"] or ""))
    rates = [r["n"] ** SMOOTHING for r in sources]
    if weights:
        unnamed = sum(x for x, r in zip(rates, sources, strict=True) if r["source"] not in weights)
        least = min(weights.values())
        rates = [weights.get(r["source"]) or least * x / unnamed for x, r in zip(rates, sources, strict=True)]
    spark = docs.sparkSession
    lanes = spark.createDataFrame([(r["source"], k) for k, r in enumerate(sources)], "name string, lane long")
    owned = sized.join(F.broadcast(lanes), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_totals(owned, ["doc_id"], "size", group="lane")
    placed = placed.withColumn("block", F.floor(F.col("before") / block_chars).cast("long"))
    turns = _turns(spark, [-(-r["n"] // block_chars) for r in sources], rates)
    return placed.join(turns, ["lane", "block"]).select("doc_id", "source", "size", "block", "turn", F.col("before").alias("place"))


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The given documents, all columns unchanged, stored in mixed order.

    Partitions follow one another and are sorted, so files written from the result hold
    the target mix wherever a reader starts. Rows that repeat an id come one after another.
    """
    turns = mixed_order(docs, id_col=id_col, **options)
    at = turns.groupBy("doc_id").agg(F.min(F.struct("turn", "place")).alias("at"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(at, F.col(f"row.{id_col}").eqNullSafe(F.col("doc_id")), "left")
    return joined.repartitionByRange("at", "doc_id").sortWithinPartitions("at", "doc_id").select("row.*")
