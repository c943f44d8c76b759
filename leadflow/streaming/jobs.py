"""Structured Streaming jobs that keep funnel tables current as rows arrive.

Sources are folders that receive Parquet files (or any streaming DataFrame with
the declared columns). Counting jobs store the distinct keys seen so far (lead and
stage pairs, history ids) in files beside the result and count only new ones, so a row
delivered twice, or replayed after a restart, never counts twice; nothing is dropped as
late, since late rows here are late against their business date, not against arrival.
After each micro-batch the full result is written as a new committed version of
the result table (see ``leadflow.sources.sinks``), so readers never see a
half-written table and a replayed batch rewrites the same version.

Every batch reads the stored keys, so give large histories few large batches. Executors
hold only the keys of their running tasks, whatever the number of keys seen.
"""

from __future__ import annotations

import posixpath
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from leadflow.functions.labels import canonical_stage
from leadflow.schema import RAW_LEADS, STAGE_HISTORY
from leadflow.sources.sinks import committed_versions, merge_lead_snapshots, path_exists, version_path


def read_history_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of stage-history rows from Parquet files landing in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(STAGE_HISTORY).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_leads_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lead snapshots from Parquet files landing in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(RAW_LEADS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


KEYS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 100_000  # of a batch whose keys are sent to the stored ones, which then aren't shuffled
WHOLE_EVERY = 100  # batches, after which all keys are written together, so that a batch reads few files


def _keys_path(result_root: str, batch_id: int) -> str:
    return posixpath.join(result_root, "keys", f"batch={batch_id:08d}")


def _write_keys(rows: DataFrame, result_root: str, batch_id: int, whole: bool) -> None:
    """Write the batch's distinct rows that no earlier batch had; with ``whole``, all distinct rows so far."""
    spark, columns = rows.sparkSession, rows.columns
    marked, total = rows.withColumn("_stored", F.lit(False)), rows.count()
    if batch_id:
        first = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
        stored = spark.read.schema(rows.schema).parquet(*(_keys_path(result_root, i) for i in range(first, batch_id)))
        if total <= MAX_BROADCAST_ROWS and not whole:
            incoming = F.broadcast(rows.distinct().toDF(*(f"_{c}" for c in columns)))
            same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
            stored = stored.join(incoming, same, "left_semi")
        else:
            total += stored.count()
        marked = marked.unionByName(stored.withColumn("_stored", F.lit(True)))
    # Dealt by key first: aggregating before the shuffle would hold a table of nearly all keys and merge few.
    keys = marked.repartition(total // KEYS_PER_TASK + 1, *columns).groupBy(*columns).agg(F.max("_stored").alias("_stored"))
    if not whole:
        keys = keys.where(~F.col("_stored"))
    keys.select(*columns).write.mode("overwrite").parquet(_keys_path(result_root, batch_id))


def _start_counts(
    keys: DataFrame, groups: list[str], count: str, columns: list[str | Column], result_root: str, checkpoint_dir: str, name: str
) -> StreamingQuery:
    """Keep the number of distinct rows of ``keys`` per group, as ``columns``, at ``result_root``."""
    # Versions are numbered by batch, so a stream that begins anew would write below the old ones, unseen.
    spark = keys.sparkSession
    if committed_versions(spark, result_root) and not path_exists(spark, posixpath.join(checkpoint_dir, "offsets")):
        raise ValueError(f"{result_root} holds results of another checkpoint; name a new folder")

    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id % WHOLE_EVERY == 0
        _write_keys(batch, result_root, batch_id, whole)
        counts = batch.sparkSession.read.parquet(_keys_path(result_root, batch_id)).groupBy(*groups).agg(F.count(F.lit(1)).alias(count))
        if not whole:
            before = batch.sparkSession.read.parquet(version_path(result_root, batch_id)).select(*groups, count)
            counts = before.unionByName(counts).groupBy(*groups).agg(F.sum(count).alias(count))
        counts.select(*columns).repartition(1).write.mode("overwrite").parquet(version_path(result_root, batch_id + 1))

    return keys.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir).foreachBatch(write).start()


def start_funnel_reach(history: DataFrame, result_root: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the distinct leads per stage at ``result_root`` current; restartable from ``checkpoint_dir``."""
    columns = [canonical_stage("stage_order").alias("stage"), "stage_order", "leads_reached"]
    keys = history.select("lead_id", "stage_order")
    return _start_counts(keys, ["stage_order"], "leads_reached", columns, result_root, checkpoint_dir, "funnel_reach")


def start_monthly_lead_counts(leads: DataFrame, result_root: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep distinct leads per creation month at ``result_root`` current."""
    months = [F.year("date_created").alias("year"), F.month("date_created").cast("tinyint").alias("month_num")]
    keys = leads.where(F.col("date_created").isNotNull()).select("lead_id", *months)
    columns = ["year", "month_num", "leads"]
    return _start_counts(keys, columns[:2], "leads", columns, result_root, checkpoint_dir, "monthly_lead_counts")


def start_stage_entries_by_day(history: DataFrame, result_root: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep distinct history rows per entry day and stage at ``result_root`` current.

    A row counts once however often and however late it is delivered.
    """
    columns = ["entry_date", "stage_order", canonical_stage("stage_order").alias("stage"), "entries"]
    keys = history.select("history_id", "entry_date", "stage_order")
    return _start_counts(keys, columns[:2], "entries", columns, result_root, checkpoint_dir, "stage_entries_by_day")


def start_lead_upserts(leads: DataFrame, target_root: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge every micro-batch of lead snapshots into the current-leads table at ``target_root``.

    A replayed batch merges the same rows again, which changes nothing.
    """
    spark = leads.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice (to size it, then to merge it).
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_lead_snapshots(spark, target_root, batch)
        finally:
            batch.unpersist()

    return (
        leads.writeStream.queryName("lead_upserts")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
