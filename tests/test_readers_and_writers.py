"""Typed readers, table writers and the quarter grouping option."""

import csv
import os

import pytest

from leadflow.operators import cleaning, trends
from leadflow.sources.sinks import write_tables
from leadflow.sources.tables import read_history_files, read_leads
from tests.fixtures import history_df, raw_df


def test_read_leads_csv_and_parquet(spark, scratch):
    path = os.path.join(scratch, "leads.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["lead_id", "lead_source", "date_created", "first_contact_time", "response_hours",
                    "sales_stage", "converted", "deal_value", "exported_at"])
        w.writerow(["L1", "Referral", "2024-01-05", "", "0.5", "Deal Closed", "Yes", "100", "2024-02-01 10:00:00"])
    (row,) = read_leads(spark, [path], raw=True).collect()
    assert row.first_contact_time is None and str(row.response_hours) == "0.5" and row.deal_value == 100
    parquet = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "stage_history.parquet")
    history = read_history_files(spark, [parquet])
    assert history.schema["stage_order"].dataType.simpleString() == "tinyint"


def test_write_tables_to_folder_and_catalog(spark, scratch):
    leads = cleaning.clean_leads(raw_df(spark))
    history = history_df(spark)
    write_tables(leads, history, os.path.join(scratch, "t"))
    assert spark.read.parquet(os.path.join(scratch, "t", "leads")).count() == 10
    write_tables(leads, history, os.path.join(scratch, "db"), database="crm_test")
    assert spark.table("crm_test.lead_stage_history").count() == history.count()
    with pytest.raises(ValueError):
        write_tables(leads, history)


def test_quarterly_trend_without_year(spark):
    leads = cleaning.clean_leads(raw_df(spark))
    merged = {r.quarter: r.total_leads for r in trends.quarterly_trend(leads, by_year=False).collect()}
    assert merged == {"Q1": 6, "Q2": 3, "Q4": 1}
