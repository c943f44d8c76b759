"""Stored stage profiles: any batching gives the same table, and funnel queries answer from it as from the history."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import audits, funnel, reports
from leadflow.plans import stage_profiles
from leadflow.sources.sinks import committed_versions, read_current
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def history(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "stage_history.parquet"))


def test_funnel_queries_answer_from_profiles_merged_in_any_order(spark, history, scratch):
    root = os.path.join(scratch, "profiles")
    part = F.pmod(F.xxhash64("history_id"), F.lit(3))
    for k in (2, 0, 1, 0):  # one batch comes twice
        stage_profiles.merge_stage_profiles(spark, root, history.where(part == k), buckets=4)
    profiles = read_current(spark, root)
    for query in (
        funnel.funnel_reach, funnel.funnel_dropoff, funnel.funnel_monotonicity, funnel.time_in_stage,
        funnel.stage_to_close_rate, funnel.stage_conversion_matrix, audits.stage_date_violations,
    ):
        assert spark_rows(query(profiles)) == spark_rows(query(history)), query.__name__


def test_updates_read_new_rows_only(spark, history, scratch):
    root = os.path.join(scratch, "updated")
    middle = history.agg(F.percentile_approx(F.unix_micros(F.col("recorded_at").cast("timestamp")), 0.9)).first()[0]
    old = F.coalesce(F.unix_micros(F.col("recorded_at").cast("timestamp")) < middle, F.lit(True))
    stage_profiles.update_stage_profiles(spark, root, history.where(old))
    # Rows far before the last update aren't read again: changing them now has no effect.
    changed = history.withColumn("stage_order", F.when(F.col("recorded_at") < "2024-01-01", 5).otherwise(F.col("stage_order")).cast("tinyint"))
    found = spark_rows(stage_profiles.update_stage_profiles(spark, root, changed))
    whole = spark_rows(stage_profiles.merge_stage_profiles(spark, os.path.join(scratch, "whole"), history))
    assert found == whole and committed_versions(spark, root) == [1, 2]
    assert spark_rows(stage_profiles.update_stage_profiles(spark, root, history.limit(0))) == whole


def test_shared_counts_and_short_profiles_replace_the_history(history):
    counts = funnel.stage_counts(history)
    assert spark_rows(reports.report_stage_dropoff(counts)) == spark_rows(reports.report_stage_dropoff(history))
    short = funnel.lead_stage_profile(history).drop("stage_set", "history_rows")
    assert spark_rows(audits.stage_date_violations(short)) == spark_rows(audits.stage_date_violations(history))
