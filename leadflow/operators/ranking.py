"""Global ranking and equal-count tiles without a single-partition window.

A window ordered over all rows with no partition key runs on one task. Instead
the rows are sorted with Spark's range-partitioned sort (boundaries sampled on
the full sort key, so a very common value is split by the tie-breaker), each row
is stamped with its partition and position, and the sorted rows are checkpointed
so that the stamps cannot change between the two uses below. A running sum over
the per-partition counts (one row per partition) then turns positions into
global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_cols`` ascending order.

    Rows that tie on every order column get distinct consecutive ranks in an
    unspecified order. Also adds ``_rank_total``, the number of rows.
    """
    checkpoint_root(df.sparkSession)
    stamped = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    stamped = stamped.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: a bounded, broadcastable table.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_rank_total"),
    )
    ranked = stamped.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(rank_col, (F.col("_offset") + pos + 1).cast("long")).drop(
        "_mid", "_part", "_offset"
    )


def equal_count_tile(rank: Column, total: Column, tiles: int = 4) -> Column:
    """Tile 1..tiles of a 1-based rank, splitting ``total`` rows into runs by row count.

    With ``q, m = divmod(total, tiles)`` the first ``m`` tiles hold ``q + 1`` rows and the
    rest ``q``, the same split as SQL's NTILE.
    """
    q = F.floor(total / tiles).cast("long")
    m = (total - q * tiles).cast("long")
    head = m * (q + 1)
    in_head = F.ceil(rank / (q + 1)).cast("int")
    in_tail = (m + F.ceil((rank - head) / F.nullif(q, F.lit(0).cast("long")))).cast("int")
    return F.when(rank <= head, in_head).otherwise(in_tail)
