"""Contiguous shards of nearly equal size, cut from global running totals of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.prefix import running_totals

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` runs of consecutive ids with nearly equal bytes.

    A document's ``size`` is its text's UTF-8 length plus 1 (for a separator). The shard
    is the one in whose equal part of all bytes the document's middle lies, so a shard's
    total misses its target by less than one document. ``slot`` numbers the documents
    of a shard from 0 and ``text_crc32`` is the checksum of the text's bytes.

    Null texts count as empty. Null ids come first and repeated ids stay together as far
    as a shard's bounds allow; every row is kept. An empty table gives no rows; one
    document longer than a shard's target leaves neighbouring shards short or empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = running_totals(sized, ["doc_id"], "size")
    total = sized.agg(F.sum("size").alias("all_bytes"))
    # One row of totals joins every document through a constant key.
    sharded = (
        placed.withColumn("one", F.lit(1))
        .join(F.broadcast(total.withColumn("one", F.lit(1))), "one")
        .withColumn("shard", F.expr(f"CAST(least({shards - 1}, (2 * before + size) * {shards} div (2 * all_bytes)) AS INT)"))
    )
    first = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )
