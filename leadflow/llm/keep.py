"""Remove listed documents from a table, and name helper columns so that they clash with none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root

MAX_BROADCAST_IDS = 1_000_000


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``; null ids stay.

    Up to a million ids (counted first) are broadcast, so that the texts stay where they
    are; more are joined by a shuffle.
    """
    checkpoint_root(docs.sparkSession)
    name = unused_name(docs, "_gone")
    gone = ids.toDF(name).distinct().checkpoint()
    few = gone.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(gone) if few else gone, F.col(id_col) == F.col(name), "left_anti")
