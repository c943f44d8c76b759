"""Corpus jobs: each takes ``(spark, tables_dir)`` and returns its result for the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_mixture,
    line_dedup,
    main_text,
    sharding,
    source_mixing,
    token_archive,
    token_lengths,
    warc_archive,
    whitening,
)
from leadflow.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer file that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and markup."""
    return main_text.page_texts(_table(spark, tables_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more."""
    return embedding_dedup.embedding_groups(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training to measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_mixture.fit(docs.where(~held_out))
    return language_mixture.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it begins."""
    return decontamination.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents that keeps every stretch at the target mix of sources."""
    return source_mixing.mixed_order(_table(spark, tables_dir, "documents"))


def token_archive_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and list what the files hold, with checksums."""
    docs = _table(spark, tables_dir, "documents")
    files = token_archive.write_tokens(docs, fresh_dir(spark, "tokens"), tokenizer_file(), END_ID)
    return token_archive.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens at every context limit."""
    return token_lengths.length_report(token_lengths.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file()))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of consecutive documents with nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to packaged web archives, and list the records read back from them."""
    files = warc_archive.write_archives(_table(spark, tables_dir, "pages"), fresh_dir(spark, "archives"))
    return warc_archive.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten documents or more have, and list what is left of every document, with checksums."""
    kept = line_dedup.without_frequent_lines(_table(spark, tables_dir, "documents"), fresh_dir(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors on the 16 main components of the distinct ones."""
    return whitening.whitened_vectors(_table(spark, tables_dir, "embeddings"))
