"""From raw documents to token files: a pipeline of five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is written as
Parquet and read again for the next stage. All but the last return the columns of
``documents``. Rows are told apart by where they are stored, so null and repeated ids
change nothing, and further columns of any name stay:

1. documents without a recognisable language are rejected;
2. one document of each group of near duplicates stays;
3. documents that hold a benchmark passage go;
4. the rest is put in an order that keeps sources at their target weights;
5. the token ids are written in that order, and an index of them is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import decontamination, jaccard_join, language_mixture, source_mixing, token_archive
from leadflow.llm.jobs import END_ID, tokenizer_file
from leadflow.llm.keep import unused_name, without
from leadflow.session import checkpoint_root, fresh_dir

# The workers that write token ids serve other stages too, so they remember few words.
TOKEN_WORDS = 100_000


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique key to every stored row, made of the number of its file and its place there.

    Returns the table and the key's name, which no column of ``docs`` has. A table that
    doesn't come from files is stored first, so that its keys are fixed.
    """
    key = unused_name(docs, "_row")
    if not docs.inputFiles():
        checkpoint_root(docs.sparkSession)
        return docs.withColumn(key, F.monotonically_increasing_id()).checkpoint(), key
    file, number = unused_name(docs, "_file"), unused_name(docs, "_number")
    stored = docs.metadataColumn("_metadata")
    placed = docs.select("*", stored["file_path"].alias(file), stored["row_index"].alias(key))
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)), strict=True)), f"{file} string, {number} long")
    whole = F.shiftleft(F.col(number), 40) + F.col(key)
    return placed.join(F.broadcast(numbers), file).withColumn(key, whole).drop(file, number), key


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that aren't in a language that the labelled documents teach.

    These are texts that are null, have no letter, or whose best mixture of languages
    explains them no better than random letters. Where no document has a language label,
    nothing can be recognised and all stay.
    """
    model = language_mixture.fit(docs)
    if not model.languages:
        return docs
    rows, key = with_row_key(docs)
    found = language_mixture.predict(rows, model, id_col=key)
    return without(rows, found.where((F.col("lang_pred") == language_mixture.UNKNOWN) | (F.col("fit") <= 0)).select("doc_id"), id_col=key).drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its shingles.

    Of rows that repeat this id, the first stays; one without an id stays only if all are.
    """
    rows, key = with_row_key(docs)
    groups = jaccard_join.jaccard_groups(rows, id_col=key).where("n_links > 0").select(F.col("doc_id").alias("row"), "class_id").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(rows.select(F.col(key).alias("row"), "doc_id"), "row").groupBy("class_id").agg(first.alias("row"))
    return without(rows, groups.join(kept, "row", "left_anti").select("row"), id_col=key).drop(key)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, key = with_row_key(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    # A phrase of less than five words is too common to show that a document holds the benchmark.
    leaks = decontamination.benchmark_leaks(rows, benchmark, id_col=key, short_items=False)
    return without(rows, leaks.select("doc_id"), id_col=key).drop(key)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that every stretch holds the target mix of sources; all stay."""
    rows, key = with_row_key(docs)
    return source_mixing.mix(rows, id_col=key).drop(key)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids in the order in which the documents are stored; return their index.

    The order is that of the files that ``docs`` was read from: by the partition number in
    their names, then by name. A table that doesn't come from files is written by
    ascending id.
    """
    order = ["doc_id"]
    if docs.inputFiles():
        stored = docs.metadataColumn("_metadata")
        number = F.expr("try_cast(regexp_extract(file, '^part-([0-9]+)', 1) AS long)").alias("part")
        docs = docs.select("doc_id", "text", stored["file_name"].alias("file"), stored["row_index"].alias("row")).select("*", number)
        order = ["part", "file", "row"]
    files = token_archive.write_tokens(docs, fresh_dir(spark, "tokens"), tokenizer_file(), END_ID, order=order, max_words=TOKEN_WORDS)
    return token_archive.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("token output", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; return the index of the token files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
