"""Drop the lines that many documents repeat, with levelled sorted runs of line hashes.

Documents arrive in batches. A run holds the hashes of lines, sorted, with the number
of documents that have them. Each new batch is merged against the runs: hashes that a
run already knows as frequent are settled and need no more counting, all others form a
new run. When a level has ``FAN_OUT`` runs, they are merged into one run of the next
level, so a hash is rewritten only a few times however many batches arrive. In the end
one more merge gives the frequent lines, which are taken out of the documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.skew import join_skewed

MIN_DOCS = 10
MIN_CHARS = 1
BATCHES = 4
FAN_OUT = 3
BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["k0", "k1"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a line's key."""
    return [F.xxhash64(key).alias("k0"), F.xxhash64(F.lit(1), key).alias("k1")]


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """The runs of one collection of documents, under ``folder``; nothing in it is ever deleted."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = []
        self.written = 0

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write a run and, if this fills its level, merge the level into a run of the next."""
        path = f"{self.folder}/level-{level}/run-{self.written}"
        counts.sortWithinPartitions(*_KEY).write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FAN_OUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy(*_KEY).agg(F.sum("docs").alias("docs"))

    @property
    def paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, counts: DataFrame) -> None:
        """Add a batch: one row per line hash (``k0``, ``k1``) with its number of documents (``docs``)."""
        if self.paths:
            settled = self.spark.read.parquet(*self.paths).where(F.col("docs") >= self.min_docs)
            counts = counts.join(settled.select(*_KEY).hint("merge"), _KEY, "left_anti")
        self._store(counts, 0)

    def frequent(self) -> DataFrame:
        """The hashes of lines that ``min_docs`` documents or more have; ``docs`` may be too low, but not below that."""
        return self._merged(self.paths).where(F.col("docs") >= self.min_docs)


def count_lines(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """The number of documents that have each line, by ``batch`` and hash of the line's key.

    A key is the line without blanks at its ends, A to Z in lower case.
    """
    keys = F.array_distinct(F.transform(_lines(_folded(F.col(text_col))), lambda line: F.trim(line, F.lit(BLANKS))))
    # Any split into batches gives the same frequent lines.
    batch = F.pmod(F.monotonically_increasing_id(), F.lit(batches)).cast("int").alias("batch")
    each = docs.select(batch, keys.alias("keys")).select("batch", F.explode("keys").alias("key")).where(F.length("key") >= min_chars)
    return each.select("batch", *_hashes(F.col("key"))).groupBy("batch", *_KEY).agg(F.count("*").alias("docs"))


def drop_lines(docs: DataFrame, frequent: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its frequent lines: ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _lines(F.col(text_col)).alias("lines"))
    lines = rows.select("row", "doc_id", F.posexplode("lines").alias("at", "line"))
    hashed = lines.select("*", *_hashes(F.trim(_folded(F.col("line")), F.lit(BLANKS))))
    marked = join_skewed(hashed, frequent, _KEY, "docs")
    kept = F.array_sort(F.collect_list(F.when(F.col("docs").isNull(), F.struct("at", "line"))))
    return (
        marked.groupBy("row", "doc_id")
        .agg(kept.alias("kept"), F.count("*").alias("n_lines"), F.count("docs").alias("n_dropped"))
        .select("doc_id", F.array_join("kept.line", "\n").alias("text"), "n_lines", "n_dropped")
    )


def without_frequent_lines(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """Drop every line whose key has ``min_chars`` code points and stands in ``min_docs`` documents or more.

    Returns one row per document: ``doc_id``, ``text`` (the other lines, unchanged and in
    order), ``n_lines`` (before dropping) and ``n_dropped``. A line counts once per
    document, however often it is repeated there. A null or empty text is one empty line.
    Every row counts as a document, also those with null or repeated ids; other columns
    are ignored, and an empty table gives no rows. The runs are written to the new,
    shared ``folder``.
    """
    spark = docs.sparkSession
    count_lines(docs, text_col, min_chars, batches).write.partitionBy("batch").parquet(f"{folder}/batches")
    counted = spark.read.schema("k0 long, k1 long, docs long, batch int").parquet(f"{folder}/batches")
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for batch in range(batches):
        runs.add(counted.where(F.col("batch") == batch).drop("batch"))
    runs.frequent().write.parquet(f"{folder}/frequent")
    return drop_lines(docs, spark.read.parquet(f"{folder}/frequent"), id_col, text_col)
