"""Find benchmark passages in documents, by SimHash fingerprints of item-sized windows.

A benchmark item of n words is compared with windows of n words. Both are sets of
five-word shingles, each weighted by its length in characters. Windows that may match
get a 64-bit SimHash; an index of eight 8-bit blocks finds every item of the window's
size within ``RADIUS`` bits, because two fingerprints that differ in at most 23 bits
differ in at most two bits of some block. The weighted Jaccard similarity of the
shingle sets then decides.

A window without any shingle of an item has similarity 0 to it, so only windows that
line up with a shared shingle are fingerprinted. Everything is built from SQL
functions: documents are scanned once, and only windows leave that scan, each distinct
one being compared once however many documents hold it.

Items of fewer than five words have no shingles. They are found as whole sequences of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root

THRESHOLD = 0.8
RADIUS = 23
SHINGLE_WORDS = 5
MAX_BROADCAST_SHINGLES = 1_000_000

# The low byte of a shingle's hash is its weight: its length in characters, up to 255.
_SHINGLES = f"""transform(
  transform(sequence(1, greatest(1, size(w) - {SHINGLE_WORDS - 1})), i -> array_join(slice(w, i, {SHINGLE_WORDS}), ' ')),
  s -> (xxhash64(s) & -256L) | least(length(s), 255))"""
_BITS = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF(
  aggregate(w, 0, (sum, x) -> sum + IF(getbit(x.h, b) = 1, x.w, -x.w)) > 0, shiftleft(1L, b), 0L))"""


def _once(value: str, body: str) -> Column:
    """``body`` with ``w`` for ``value``, which is computed once and not in every step of a loop in ``body``."""
    return F.expr(f"transform(array({value}), w -> {body})[0]")


def _words(text_col: str) -> str:
    return f"array_remove(split(lower(coalesce({text_col}, '')), '[^\\\\p{{L}}\\\\p{{N}}_]+'), '')"


def _shingled(rows: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by the array ``shingles``, in text order; it is empty below five words."""
    return rows.withColumn("shingles", _once(_words(text_col), f"IF(size(w) < {SHINGLE_WORDS}, array(), {_SHINGLES})")).drop(text_col)


def _fingerprinted(sets: DataFrame) -> DataFrame:
    """Add the SimHash ``bits`` of the distinct shingles in the column ``shingles``."""
    return sets.withColumn("bits", _once("transform(shingles, s -> struct(xxhash64(s) AS h, CAST(s & 255L AS INT) AS w))", _BITS))


def _blocks() -> Column:
    """The fingerprint's eight blocks as (number, value)."""
    return F.explode(_once("bits", "transform(sequence(0, 7), k -> struct(k AS block, (shiftright(w, 8 * k) & 255L) AS value))"))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s.bitwiseAND(255))


def _windows_near_shingles(given: DataFrame, anchors: DataFrame) -> DataFrame:
    """Item-sized windows of the documents' ``shingles`` that line up with a shared shingle.

    With few benchmark shingles, they are looked up while a document is read. With many, only
    a shingle's place is shuffled to find them; the documents' arrays are then joined to the
    distinct windows and cut at once, so an array is shuffled once and not for each shingle.
    """
    def begin(pos):
        return F.greatest(F.col(pos) - F.col("place.at"), F.lit(0)).alias("first_word")

    if anchors.count() <= MAX_BROADCAST_SHINGLES:
        shared = (
            given.select("doc_id", "shingles", F.posexplode_outer("shingles").alias("pos", "shingle"))
            .join(F.broadcast(anchors), "shingle")
            .select("doc_id", "shingles", "pos", F.explode("places").alias("place"))
        )
        spots = shared.select("doc_id", "shingles", begin("pos"), F.col("place.n").alias("n"))
    else:
        given = given.withColumn("copy", F.xxhash64("shingles"))
        shared = given.select("doc_id", "copy", F.posexplode("shingles").alias("pos", "shingle")).join(anchors.hint("merge"), "shingle")
        shared = shared.select("doc_id", "copy", "pos", F.explode("places").alias("place"))
        wanted = shared.select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), begin("pos"), F.col("place.n").alias("n")).distinct()
        spots = given.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("copy") == F.col("_copy")))
    return spots.select("doc_id", "first_word", "n", F.array_distinct(F.slice("shingles", F.col("first_word") + 1, F.col("n"))).alias("shingles"))


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold all words of a shorter benchmark item in a row."""
    items = benchmark.withColumn("w", F.expr(_words("item_text"))).where(f"size(w) BETWEEN 1 AND {SHINGLE_WORDS - 1}")
    items = items.select("item_id", F.size("w").alias("n"), F.array_join("w", " ").alias("phrase")).distinct().checkpoint()
    lengths = sorted(r["n"] for r in items.select("n").distinct().collect())  # at most four
    if items.count() <= MAX_BROADCAST_SHINGLES:
        items = F.broadcast(items)
    found = docs.select("doc_id", F.lit(None).cast("int").alias("pos"), F.lit("").alias("phrase")).limit(0)
    for n in lengths:
        phrases = f"IF(size(w) < {n}, array(), transform(sequence(1, greatest(1, size(w) - {n - 1})), i -> array_join(slice(w, i, {n}), ' ')))"
        found = found.unionByName(docs.select("doc_id", F.posexplode(_once(_words("text"), phrases)).alias("pos", "phrase")))
    first = F.min("pos").alias("first_word")
    return found.join(items, "phrase").groupBy("doc_id", "item_id").agg(first).select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "first_word")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    short_items: bool = True,
) -> DataFrame:
    """The documents that hold a passage like a benchmark item, one row per document and item.

    Columns: ``doc_id``, ``item_id``, ``similarity`` (of the most similar window) and
    ``first_word`` (where that window begins, from 0). Case and punctuation are ignored.
    Items of fewer than five words match where all their words stand in a row; a common
    phrase may be no leak, so ``short_items`` can leave them out. Null texts, and texts or
    items without a word, match nothing. Documents with a null id are reported with a null id; rows that repeat an id
    are reported once. Without documents or items there are no rows.
    """
    checkpoint_root(docs.sparkSession)
    asked = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    items = _shingled(asked, "item_text")
    items = items.withColumn("n", F.size("shingles")).where("n > 0").checkpoint()
    anchors = items.select("n", F.posexplode("shingles").alias("at", "shingle")).groupBy("shingle").agg(F.collect_set(F.struct("n", "at")).alias("places")).checkpoint()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Shingles of one passage line up at the same window; it is kept once.
    windows = (
        _windows_near_shingles(_shingled(texts, "text"), anchors)
        .withColumn("content", F.xxhash64("shingles"))
        .dropDuplicates(["doc_id", "first_word", "n", "content"])
        .checkpoint()
    )
    contents = _fingerprinted(windows.select("n", "content", "shingles").dropDuplicates(["n", "content"]))

    flips = F.array(*(F.lit(x).cast("long") for x in range(256) if x.bit_count() <= 2))
    listed = _fingerprinted(items.withColumn("shingles", F.array_distinct("shingles"))).select("item_id", "n", F.col("shingles").alias("item"), "bits")
    index = listed.select("item_id", "n", "item", F.col("bits").alias("item_bits"), _blocks().alias("b"))
    index = index.withColumn("flip", F.explode(flips))
    index = index.select("item_id", "n", "item", "item_bits", F.col("b.block").alias("block"), F.col("b.value").bitwiseXOR(F.col("flip")).alias("value"))
    both = F.array_intersect("shingles", "item")
    similarity = _weight(both) / (_weight(F.col("shingles")) + _weight(F.col("item")) - _weight(both))
    similar = (
        contents.select("n", "content", "shingles", "bits", _blocks().alias("b"))
        .select("n", "content", "shingles", "bits", "b.*")
        .join(index, ["n", "block", "value"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .dropDuplicates(["n", "content", "item_id"])
        .select("n", "content", "item_id", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    best = F.max(F.struct("similarity", -F.col("first_word"))).alias("best")
    leaks = (
        windows.select("doc_id", "first_word", "n", "content")
        .join(similar, ["n", "content"])
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"))
    )
    return leaks.unionByName(_short_leaks(texts, asked)) if short_items else leaks
