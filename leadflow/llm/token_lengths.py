"""Exact token counts of a corpus for every context limit at once.

Documents are aggregated by their encoded length. That histogram is small, however
large the corpus is; sums over its suffixes tell how many documents reach a length and
how many tokens remain if all are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.llm.tokens import encoder


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) for each row; null and empty texts have 0 tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            sizes = [len(encode(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.transform(map_batches, run, "doc_id long, n_tokens long")


def length_report(counts: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with exact answers for it as a context limit.

    - ``documents``: documents of exactly this length
    - ``fit_documents``, ``fit_tokens``: documents that fit the limit whole, and their tokens
    - ``longer_documents``: documents that don't fit
    - ``truncated_tokens``: tokens kept when every document is cut at the limit
    - ``quantile``: share of documents up to this length

    Rows without a length are left out; an empty table gives an empty report. For a
    limit between two rows, see ``at_limit``.
    """
    sizes = counts.where(F.col(length_col).isNotNull()).groupBy(F.col(length_col).alias("n_tokens")).agg(F.count("*").alias("documents"))
    # One row per distinct length: bounded by the longest document, not by the corpus.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    zero = F.lit(0).cast("long")
    return (
        sizes.withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), zero))
        .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), zero))
        .withColumn("all_documents", F.sum("documents").over(every))
        .withColumn("all_tokens", F.sum(tokens).over(every))
        .select(
            "n_tokens",
            "documents",
            (F.col("all_documents") - F.col("longer_documents")).alias("fit_documents"),
            (F.col("all_tokens") - F.col("longer_tokens")).alias("fit_tokens"),
            "longer_documents",
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
            ((F.col("all_documents") - F.col("longer_documents")) / F.col("all_documents")).alias("quantile"),
        )
    )


def at_limit(report: DataFrame, limit: int) -> DataFrame:
    """One row for any limit: tokens kept when documents are cut there, and documents that fit whole."""
    fits = F.col("n_tokens") <= limit
    zero = F.lit(0).cast("long")
    sums = report.agg(
        *(F.coalesce(F.max(F.when(fits, F.col(c))), zero).alias(c) for c in ("fit_documents", "fit_tokens")),
        F.coalesce(F.sum(F.when(~fits, F.col("documents"))), zero).alias("longer_documents"),
    )
    return sums.select(
        F.lit(limit).alias("context_limit"),
        "fit_documents",
        "longer_documents",
        (F.col("fit_tokens") + F.col("longer_documents") * limit).alias("truncated_tokens"),
    )


def quantile_length(report: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least this share of documents doesn't exceed."""
    return report.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
