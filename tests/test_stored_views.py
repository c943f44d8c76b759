"""Views stored in a catalogue return what the report operators do, from whatever the tables hold."""

import os

import pytest

from leadflow.operators import cleaning, reports
from leadflow.plans.stored_views import TABLES, VIEWS, publish_report_views
from tests.compare import spark_rows

REPORTS = {
    "vw_source_performance": lambda leads, history: reports.report_source_performance(leads),
    "vw_monthly_trend": lambda leads, history: reports.report_monthly_trend(leads),
    "vw_pipeline_funnel": lambda leads, history: reports.report_stage_funnel(history),
    "vw_pipeline_dropoff": lambda leads, history: reports.report_stage_dropoff(history),
    "vw_response_time": lambda leads, history: reports.report_response_time(leads),
    "vw_full_data": reports.report_lead_detail,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    leads = cleaning.clean_leads(spark.read.parquet(os.path.join(folder, "raw_leads.parquet")))
    leads.write.parquet(path := str(tmp_path_factory.mktemp("leads") / "leads"))
    return spark.read.parquet(path), spark.read.parquet(os.path.join(folder, "stage_history.parquet"))


def test_views_answer_from_the_tables_of_the_day(spark, tables, scratch):
    leads, history = tables
    first = publish_report_views(spark, leads, history, "crm_reports", scratch)
    assert [(r["object_name"], r["object_type"]) for r in first.collect()] == [(t, "table") for t in TABLES] + [(v, "view") for v in VIEWS]
    before = spark_rows(first)
    assert spark_rows(publish_report_views(spark, leads, history, "crm_reports", scratch)) == before
    other = spark.newSession()  # shares the catalogue, not the session's own views
    for part in (leads, leads.where("lead_source = 'Referral'")):
        if part is not leads:
            before = spark_rows(publish_report_views(spark, part, history.where("stage_order != 2"), "crm_reports", scratch))
            history = history.where("stage_order != 2")
            for name in TABLES:  # a session that has read a table keeps its list of files until told otherwise
                other.catalog.refreshTable(f"crm_reports.{name}")
        for name, build in REPORTS.items():
            got, want = other.table(f"crm_reports.{name}"), build(part, history)
            assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
            assert spark_rows(got) == spark_rows(want)
            assert (name, "view", got.count()) in before


def test_views_follow_rows_added_to_their_tables(spark, tables, scratch):
    leads, history = tables
    publish_report_views(spark, leads, history, "growing", scratch)
    reached = spark.table("growing.vw_pipeline_funnel").where("stage_order = 1").first()["leads_reached"]
    new = history.where("stage_order = 1").limit(1).selectExpr("history_id", "'new lead' AS lead_id", "stage", "stage_order", "entry_date", "recorded_at")
    new.write.insertInto("growing.lead_stage_history")
    assert spark.table("growing.vw_pipeline_funnel").where("stage_order = 1").first()["leads_reached"] == reached + 1


def test_a_table_with_other_columns_is_replaced(spark, tables, scratch):
    spark.sql(f"CREATE DATABASE changed LOCATION '{scratch}/changed'")
    spark.range(3).write.saveAsTable("changed.sales_leads")
    publish_report_views(spark, *tables, "changed", scratch)
    assert spark.table("changed.sales_leads").columns == tables[0].columns
