"""Streaming operators over a folder that receives files; the files are written by the test."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow import streaming
from leadflow.operators import funnel
from leadflow.sources.sinks import read_current
from leadflow.streaming import jobs as stream_jobs


@pytest.fixture
def history(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "stage_history.parquet"))


def test_daily_entries_count_each_row_once(spark, history, scratch):
    landing = os.path.join(scratch, "landing")
    history.write.parquet(os.path.join(landing, "first"))
    result, ckpt = os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")
    query = streaming.start_stage_entries_by_day(streaming.read_history_stream(spark, landing), result, ckpt)
    try:
        query.processAllAvailable()
        # The same rows delivered again in a second file.
        history.where(F.col("stage_order") == 2).write.parquet(os.path.join(landing, "again"))
        query.processAllAvailable()
    finally:
        query.stop()
    counts = read_current(spark, result)
    assert counts.agg(F.sum("entries")).collect()[0][0] == history.count()
    want = history.groupBy("entry_date", "stage_order").count().collect()
    assert sorted((r.entry_date, r.stage_order, r["count"]) for r in want) == sorted(
        (r.entry_date, r.stage_order, r.entries) for r in counts.collect()
    )


def test_funnel_reach_stream_survives_restart(spark, history, scratch):
    landing = os.path.join(scratch, "landing")
    result, ckpt = os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")
    early = F.col("recorded_at") < F.lit("2024-07-01").cast("timestamp_ntz")
    history.where(early).write.parquet(os.path.join(landing, "a"))
    streaming.run_until_caught_up(streaming.start_funnel_reach(streaming.read_history_stream(spark, landing), result, ckpt))
    history.where(~early).write.parquet(os.path.join(landing, "b"))
    streaming.run_until_caught_up(streaming.start_funnel_reach(streaming.read_history_stream(spark, landing), result, ckpt))
    got = sorted(map(tuple, read_current(spark, result).collect()))
    assert got == sorted(map(tuple, funnel.funnel_reach(history).collect()))
    with pytest.raises(ValueError, match="another checkpoint"):
        streaming.start_funnel_reach(streaming.read_history_stream(spark, landing), result, f"{ckpt}-new")


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_seen_keys_are_stored_in_files_and_count_once(spark, history, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(stream_jobs, "WHOLE_EVERY", 2)
    monkeypatch.setattr(stream_jobs, "MAX_BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(stream_jobs, "KEYS_PER_TASK", 1000)
    landing, result, ckpt = (os.path.join(scratch, name) for name in ("landing", "result", "ckpt"))
    unnamed = F.when(F.col("history_id") % 50 != 0, F.col("lead_id")).alias("lead_id")  # rows without a lead, made up here
    history = history.withColumn("lead_id", unnamed)
    for i in range(5):  # every group overlaps the one before
        history.where((F.col("history_id") % 5).isin(i, (i + 4) % 5)).coalesce(1).write.parquet(os.path.join(landing, str(i)))
    query = streaming.start_funnel_reach(streaming.read_history_stream(spark, landing, 1), result, ckpt)
    try:
        query.processAllAvailable()
        assert len(query.recentProgress) >= 5
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    finally:
        query.stop()
    want = history.select("lead_id", "stage_order").distinct().groupBy("stage_order").count().collect()
    got = read_current(spark, result).select("stage_order", "leads_reached").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
