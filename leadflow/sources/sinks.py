"""Writing result tables, and stored tables with one row per key.

A stored table keeps one row per key (such as the newest snapshot of every lead), dealt
into hash buckets. A merge rewrites only the buckets that its batch touches, in a folder
of their own, and then writes a new version: a manifest that names the folder of every
bucket. Spark's job commit marks a version with ``_SUCCESS`` when it is complete, and
readers take the highest committed one. A merge that fails part-way therefore leaves the
previous version as the current one, and a retry writes the version anew. Files of
earlier versions are kept for the operator to expire.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.schema import RAW_LEADS

_VERSION_PREFIX = "version="


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what was there."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_tables(
    leads: DataFrame, history: DataFrame, path: str | None = None, fmt: str = "parquet", database: str | None = None
) -> None:
    """Persist the cleaned leads and the stage history.

    With ``database``, both become catalog tables ``<database>.sales_leads`` and
    ``<database>.lead_stage_history`` (the database is created if needed, stored under
    ``path`` when given); otherwise they are written as ``path/leads`` and ``path/history``.
    """
    if database is None:
        if path is None:
            raise ValueError("give a path or a database")
        write_table(leads, posixpath.join(path, "leads"), fmt)
        write_table(history, posixpath.join(path, "history"), fmt)
        return
    spark = leads.sparkSession
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    leads.write.mode("overwrite").format(fmt).saveAsTable(f"`{database}`.sales_leads")
    history.write.mode("overwrite").format(fmt).saveAsTable(f"`{database}`.lead_stage_history")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write job committed."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                versions.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return posixpath.join(root, f"{_VERSION_PREFIX}{version:08d}")


def _manifest(spark: SparkSession, root: str, version: int) -> dict[int, str] | None:
    """The folder of every bucket in a version, or None if the version holds the rows themselves."""
    stored = spark.read.parquet(version_path(root, version))
    if stored.columns != _MANIFEST.fieldNames():
        return None
    return {row["_bucket"]: row["_folder"] for row in stored.collect()}


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    folders = _manifest(spark, root, versions[-1])
    if folders is None:
        return spark.read.parquet(version_path(root, versions[-1]))
    return _read_buckets(spark, root, folders)


def _read_buckets(spark: SparkSession, root: str, folders: dict[int, str]) -> DataFrame:
    return spark.read.parquet(*(posixpath.join(root, folders[b], f"_bucket={b}") for b in sorted(folders)))


# One row per bucket, at most ``BUCKETS`` in all.
_MANIFEST = T.StructType([T.StructField("_bucket", T.IntegerType()), T.StructField("_folder", T.StringType())])
BUCKETS = 64

# A batch touching at most this many distinct leads has its ids broadcast, so the
# stored buckets are filtered in place instead of being shuffled by lead.
MAX_BROADCAST_BATCH_LEADS = 2_000_000


def merge_groups(
    spark: SparkSession, root: str, batch: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``batch`` into the table at ``root``, which has one row per ``key``; return the new version.

    ``combine`` makes one row per key, with the columns of ``batch``, from rows of the batch
    (``_stored`` is 0) and of the table (``_stored`` is 1).

    Only buckets that hold a key of the batch are written. ``buckets`` counts when the
    table is new; choose it so that a bucket is a few files. When the batch has at most
    ``MAX_BROADCAST_BATCH_LEADS`` keys (counted first), stored rows of other keys are
    copied through a broadcast anti join; otherwise the touched buckets are shuffled.
    """
    cols = batch.columns
    versions = committed_versions(spark, root)
    folders = _manifest(spark, root, versions[-1]) if versions else {}
    if folders:
        buckets = int(next(iter(folders.values())).rpartition("-of-")[2])
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    incoming = batch.withColumn("_stored", F.lit(0))
    touched = {r[0] for r in batch.select(bucket).distinct().collect()}
    if versions and not touched:
        return read_current(spark, root)
    if folders is None:  # the version holds its rows itself, so all of them are dealt into buckets now
        stored = spark.read.parquet(version_path(root, versions[-1])).select(*cols)
        touched |= {r[0] for r in stored.select(bucket).distinct().collect()}
        folders, old = {}, {}
        incoming = incoming.unionByName(stored.withColumn("_stored", F.lit(1)))
    else:
        old = {b: folder for b, folder in folders.items() if b in touched}
    if not old:
        merged = combine(incoming)
    else:
        stored = _read_buckets(spark, root, old).select(*cols).withColumn("_stored", F.lit(1))
        keys = batch.select(F.col(key).alias("_key")).distinct()
        same = F.col(key).eqNullSafe(F.col("_key"))
        if keys.limit(MAX_BROADCAST_BATCH_LEADS + 1).count() <= MAX_BROADCAST_BATCH_LEADS:
            keys = F.broadcast(keys)
            others = stored.join(keys, same, "left_anti").select(*cols)
            merged = others.unionByName(combine(stored.join(keys, same, "left_semi").unionByName(incoming)))
        else:
            merged = combine(stored.unionByName(incoming))
    version = (versions[-1] + 1) if versions else 1
    target = version_path(root, version)
    if not touched:  # an empty first batch is stored as it is, for its columns
        merged.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    folder = f"buckets/{version:08d}-{uuid.uuid4().hex[:8]}-of-{buckets}"
    merged.withColumn("_bucket", bucket).write.partitionBy("_bucket").parquet(posixpath.join(root, folder))
    folders |= dict.fromkeys(touched, folder)
    spark.createDataFrame(sorted(folders.items()), _MANIFEST).coalesce(1).write.mode("overwrite").parquet(target)
    return _read_buckets(spark, root, folders)


def merge_rows(
    spark: SparkSession, root: str, batch: DataFrame, key: str, order: str, latest: bool = True, buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``batch`` into the table at ``root``, which has one row per ``key``; return the new version.

    Of all rows with one key, that with the greatest ``order`` stays (the smallest if not
    ``latest``). A stored row gives way only to one that is strictly better, so merging a
    batch again, or merging batches in another order, gives the same table. Values are
    copied unchanged. See ``merge_groups`` for what is written.
    """

    def best(rows: DataFrame) -> DataFrame:
        # Between equals, the stored row stays.
        pick, stored = (F.max_by, F.col("_stored")) if latest else (F.min_by, -F.col("_stored"))
        return rows.groupBy(key).agg(pick(F.struct(*batch.columns), F.struct(order, stored)).alias("_row")).select("_row.*")

    return merge_groups(spark, root, batch, key, best, buckets)


def merge_lead_snapshots(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge raw lead snapshots into the current-leads table at ``root``; return the new version.

    A stored lead is replaced only by a strictly later ``exported_at``; new leads are
    inserted. See ``merge_rows``.
    """
    return merge_rows(spark, root, batch.select(*RAW_LEADS.fieldNames()), "lead_id", "exported_at")
