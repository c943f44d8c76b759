"""Merging lead snapshots: newest wins, independent of batching and order, idempotent, atomic."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow.sources import sinks
from leadflow.sources.sinks import committed_versions, merge_lead_snapshots, read_current, version_path


def newest_per_lead(raw):
    return raw.groupBy("lead_id").agg(F.max_by(F.struct(*raw.columns), "exported_at").alias("r")).select("r.*")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_split_and_order_gives_newest_row(spark, scratch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "raw_leads.parquet"))
    want = rows(newest_per_lead(raw))
    for name, bucket in [("hash", F.pmod(F.xxhash64("lead_id", "exported_at"), F.lit(3))),
                         ("time", F.when(F.col("exported_at") < "2024-06-01", 2).otherwise(0))]:
        root = os.path.join(scratch, name)
        for b in (2, 1, 0):  # newest exports may arrive first
            merge_lead_snapshots(spark, root, raw.where(bucket == b))
        assert rows(read_current(spark, root)) == want


def test_repeated_batch_changes_nothing(spark, scratch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    root = os.path.join(scratch, "t")
    first = rows(merge_lead_snapshots(spark, root, raw))
    assert rows(merge_lead_snapshots(spark, root, raw)) == first
    older = raw.withColumn("exported_at", F.col("exported_at") - F.expr("INTERVAL 1 DAY"))
    assert rows(merge_lead_snapshots(spark, root, older.withColumn("converted", F.lit("changed")))) == first


def test_uncommitted_version_is_ignored(spark, scratch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    root = os.path.join(scratch, "t")
    merge_lead_snapshots(spark, root, raw)
    # A version folder without a commit marker stands for a merge that died part-way.
    raw.limit(3).write.parquet(version_path(root, 2))
    os.remove(os.path.join(version_path(root, 2), "_SUCCESS"))
    assert committed_versions(spark, root) == [1]
    assert read_current(spark, root).count() == raw.select("lead_id").distinct().count()


def test_large_batch_path_gives_the_same_table(spark, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "raw_leads.parquet"))
    half = F.pmod(F.xxhash64("lead_id", "exported_at"), F.lit(2)) == 0
    monkeypatch.setattr(sinks, "MAX_BROADCAST_BATCH_LEADS", 0)
    root = os.path.join(scratch, "big")
    merge_lead_snapshots(spark, root, raw.where(half))
    assert rows(merge_lead_snapshots(spark, root, raw.where(~half))) == rows(newest_per_lead(raw))


def test_latest_of_many_versions_is_read(spark, scratch):
    root = os.path.join(scratch, "many")
    for v in (2, 9, 10, 11):
        spark.range(v).write.parquet(version_path(root, v))
    assert committed_versions(spark, root) == [2, 9, 10, 11]
    assert read_current(spark, root).count() == 11


def test_small_batch_leaves_other_buckets_alone(spark, scratch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    root = os.path.join(scratch, "buckets")
    merge_lead_snapshots(spark, root, raw)
    before = set(read_current(spark, root).inputFiles())
    newer = raw.where("lead_id = 'L000000007'").withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 1 DAY"))
    assert newer.count()
    merged = merge_lead_snapshots(spark, root, newer)
    after = set(merged.inputFiles())
    assert len(before) == sinks.BUCKETS and len(before - after) == 1
    assert rows(merged) == rows(newest_per_lead(raw.unionByName(newer)))


def test_merge_that_dies_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    root = os.path.join(scratch, "dies")
    half = F.pmod(F.xxhash64("lead_id", "exported_at"), F.lit(2)) == 0
    first = rows(merge_lead_snapshots(spark, root, raw.where(half)))

    def die(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(type(spark), "createDataFrame", die)  # the buckets are written by then, the manifest isn't
        merge_lead_snapshots(spark, root, raw.where(~half))
    assert rows(read_current(spark, root)) == first
    assert rows(merge_lead_snapshots(spark, root, raw.where(~half))) == rows(newest_per_lead(raw))


def test_table_without_buckets_is_dealt_into_them(spark, scratch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    root = os.path.join(scratch, "plain")
    newest_per_lead(raw).write.parquet(version_path(root, 1))
    assert rows(merge_lead_snapshots(spark, root, raw.limit(1))) == rows(newest_per_lead(raw))
    root = os.path.join(scratch, "empty")
    assert merge_lead_snapshots(spark, root, raw.limit(0)).count() == 0
    assert rows(merge_lead_snapshots(spark, root, raw)) == rows(newest_per_lead(raw))
