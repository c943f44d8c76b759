"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_skewed(rows: DataFrame, keyed: DataFrame, on: list[str], weight: str) -> DataFrame:
    """Left join of ``rows`` with ``keyed``, which has one row per key and its number of rows in ``weight``.

    The ``HOT_KEYS`` heaviest keys are broadcast, so rows that have them stay where they
    are; each of the other keys holds less than one in ``HOT_KEYS`` rows, whatever the
    data. The result has the columns of ``rows`` and those of ``keyed`` but its key. The
    first key column must be a bigint; rows with a null key match nothing.
    """
    values = [c for c in keyed.columns if c not in on]
    found = keyed.select(*(F.col(c).alias(f"_{c}") for c in on), F.struct(*values).alias("_value"), F.col(weight).alias("_weight"))
    hot = found.orderBy(F.desc("_weight")).limit(HOT_KEYS).select(*(F.col(f"_{c}").alias(f"_hot_{c}") for c in on), F.col("_value").alias("_hot"))
    same = F.lit(True)
    for c in on:
        same &= F.col(c) == F.col(f"_hot_{c}")
    first = rows.join(F.broadcast(hot), same, "left").drop(*(f"_hot_{c}" for c in on))
    # Rows that have found their key are spread evenly over the second join.
    spread = first.withColumn("_at", F.when(F.col("_hot").isNull(), F.col(on[0])).otherwise(F.monotonically_increasing_id()))
    same = (F.col("_at") == F.col(f"_{on[0]}")) & F.col("_hot").isNull()
    for c in on[1:]:
        same &= F.col(c) == F.col(f"_{c}")
    value = F.coalesce("_hot", "_value")
    return spread.join(found.drop("_weight"), same, "left").select(*rows.columns, *(value[c].alias(c) for c in values))
