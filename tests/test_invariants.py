"""Relations that must hold between queries, and independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.operators import cleaning, funnel, overview, reports
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_funnel_by_source_columns_add_up(spark, tables):
    by_source = jobs.funnel_by_source(spark, tables).collect()
    leads = jobs.cleaned_leads(spark, tables).select("lead_id")
    history = spark.read.parquet(os.path.join(tables, "stage_history.parquet")).join(leads, "lead_id")
    reach = {r.stage_order: r.leads_reached for r in funnel.funnel_reach(history).collect()}
    cols = ["initial_contact", "qualified_lead", "sales_meeting", "proposal_sent", "deal_closed"]
    for k, c in enumerate(cols, start=1):
        assert sum(r[c] for r in by_source) == reach[k]


def test_lead_detail_has_a_row_per_lead_without_repeats(spark, tables):
    leads = jobs.cleaned_leads(spark, tables)
    history = spark.read.parquet(os.path.join(tables, "stage_history.parquet"))
    once = funnel.first_stage_entries(history).select(
        F.lit(0).cast("long").alias("history_id"), "lead_id", "stage",
        "stage_order", F.col("first_entry_date").alias("entry_date"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
    )
    assert reports.report_lead_detail(leads, once).count() == leads.count()


def test_reach_is_reverse_running_sum_of_final_stages_on_consistent_data(spark):
    from tests.fixtures import history_df, raw_df

    leads = cleaning.clean_leads(raw_df(spark))
    finals = {r.final_stage: r.lead_count for r in overview.final_stage_distribution(leads).collect()}
    reach = [r.leads_reached for r in funnel.funnel_reach(history_df(spark)).collect()]
    order = ["Initial Contact", "Qualified Lead", "Sales Meeting", "Proposal Sent", "Deal Closed"]
    assert reach == [sum(finals.get(s, 0) for s in order[k:]) for k in range(5)]


@pytest.mark.parametrize("name", ["source_performance", "funnel_by_source", "time_in_stage", "deal_value_tiles",
                                  "stage_date_violations", "monthly_trend"])
def test_partitioning_does_not_change_results(spark, tables, name, scratch):
    base = spark_rows(getattr(jobs, name)(spark, tables))
    # The same tables, written with a different file layout.
    for t in ("raw_leads", "stage_history"):
        spark.read.parquet(os.path.join(tables, f"{t}.parquet")).repartition(13).write.parquet(
            os.path.join(scratch, f"{t}.parquet"))
    assert spark_rows(getattr(jobs, name)(spark, scratch)) == base
