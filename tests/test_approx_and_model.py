"""Approximate aggregates stay within their bounds; the propensity score beats chance on held-out leads."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow import jobs


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_funnel_reach_within_two_percent(spark, tables):
    approx = {r.stage_order: r.leads_reached_approx for r in jobs.approx_funnel_reach(spark, tables).collect()}
    exact = {r.stage_order: r.leads_reached for r in jobs.funnel_reach(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.02 * n
        if n < 100:
            assert approx[k] == n


def test_small_stage_is_exact(spark, scratch):
    from leadflow.operators.approx import approx_funnel_reach

    history = spark.createDataFrame(
        [(i, f"L{i % 57}", "Deal Closed", 5, None, None) for i in range(500)],
        "history_id long, lead_id string, stage string, stage_order tinyint, entry_date date, recorded_at timestamp_ntz",
    )
    (row,) = approx_funnel_reach(history).collect()
    assert row.leads_reached_approx == 57.0


def test_approx_median_rank_error(spark, tables):
    leads = jobs.cleaned_leads(spark, tables)
    approx = jobs.approx_median_response_by_source(spark, tables).collect()
    for r in approx:
        group = leads.where(F.col("lead_source").eqNullSafe(F.lit(r.lead_source)) & F.col("response_hours").isNotNull())
        n = group.count()
        assert r.leads_with_hours == n
        if n == 0:
            assert r.approx_median_hours is None
            continue
        below = group.where(F.col("response_hours") < r.approx_median_hours).count()
        at_or_below = group.where(F.col("response_hours") <= r.approx_median_hours).count()
        assert below / n <= 0.51 and at_or_below / n >= 0.49


def test_approx_quartiles_rank_error(spark, tables):
    (q,) = jobs.approx_deal_value_quartiles(spark, tables).collect()
    values = jobs.cleaned_leads(spark, tables).where(F.col("deal_value").isNotNull())
    n = values.count()
    assert q.deals == n and q.q25 <= q.q50 <= q.q75
    for p, v in [(0.25, q.q25), (0.5, q.q50), (0.75, q.q75)]:
        assert values.where(F.col("deal_value") < v).count() / n <= p + 0.01
        assert values.where(F.col("deal_value") <= v).count() / n >= p - 0.01


def test_propensity_ranks_held_out_converters(spark, tables):
    scored = jobs.conversion_propensity(spark, tables)
    assert scored.count() == jobs.cleaned_leads(spark, tables).count()
    held = scored.where("held_out").select(F.col("converted_flag").cast("double").alias("label"),
                                          F.col("propensity").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)
    assert auc > 0.6
