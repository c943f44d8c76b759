"""Physical plans: no Python in the hot path, skew-safe reductions, no lead rows broadcast."""

import os

import pytest

from leadflow import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


ANALYSIS_JOBS = [
    "overall_kpis", "source_performance", "funnel_reach", "funnel_by_source", "time_in_stage",
    "stage_velocity_by_source", "monthly_trend", "report_lead_detail", "constraint_violations",
    "stage_date_violations", "orphan_history", "cohort_funnel_by_month",
]


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_python_udfs(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_funnel_by_source_has_no_expand(spark, tables):
    assert "Expand" not in plan_of(jobs.funnel_by_source(spark, tables))


def test_cleaning_shuffles_once_and_broadcasts_nothing(spark, tables):
    plan = plan_of(jobs.cleaned_leads(spark, tables))
    assert plan.count("Exchange hashpartitioning(lead_id") == 1
    assert "Broadcast" not in plan


def test_history_is_reduced_before_joining_leads(spark, tables):
    plan = plan_of(jobs.funnel_by_source(spark, tables))
    # The history side reaches the join as per-lead aggregates, never raw rows.
    assert "partial_min" in plan or "partial_count" in plan or "partial_collect_set" in plan


def test_scans_read_only_needed_columns(spark, tables):
    df = jobs.funnel_reach(spark, tables)
    df._jdf.queryExecution().executedPlan()  # force planning
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<lead_id:string,stage_order:tinyint>" in text


@pytest.mark.parametrize("name", ["deal_value_tiles", "high_value_deals", "expand_stage_history"])
def test_global_ranking_has_no_single_task_window_over_rows(spark, tables, name):
    plan = plan_of(getattr(jobs, name)(spark, tables))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows, "ranking should use a running sum over partition counts"
    # The only windows run over the per-partition counts, never over lead rows.
    assert all("_n" in line and "lead_id" not in line for line in windows)
    assert "ntile" not in plan and "row_number" not in plan
