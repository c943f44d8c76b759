"""Export files that differ in their columns, hold awkward CSV fields, or come in very large numbers of leads.

All rows are made up for the tests.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from leadflow.operators import cleaning, overview, response
from leadflow.schema import RAW_LEADS
from leadflow.sources.loaders import load_raw_leads, load_stage_history
from leadflow.sources.tables import read_history_files

WITH_ID = "history_id,lead_id,stage,stage_order,entry_date,recorded_at\n911,L1,Initial Contact,1,2024-01-01,2024-01-01 08:00:00\n"
WITHOUT_ID = "lead_id,stage,stage_order,entry_date,recorded_at\nL2,Qualified Lead,2,2024-01-02,2024-01-02 08:00:00\n"
LEADS_HEADER = "lead_id,lead_source,date_created,first_contact_time,response_hours,sales_stage,converted,deal_value,exported_at\n"
LEAD_END = ",2024-01-01,2024-01-01,2.0,Deal Closed,Yes,100,2024-02-01 00:00:00"


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_history_files_with_and_without_ids_load_together(spark, scratch, fmt, names):
    paths = []
    for name, text in zip(names, (WITH_ID, WITHOUT_ID), strict=True):
        path = os.path.join(scratch, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        if fmt == "parquet":
            typed = read_history_files(spark, path)
            (typed if text is WITH_ID else typed.drop("history_id")).write.parquet(path := os.path.join(scratch, name))
        paths.append(path)
    result = load_stage_history(spark, sorted(paths), os.path.join(scratch, "out"), fmt)
    rows = spark.read.parquet(result.accepted_path).select("history_id", "lead_id", "stage_order").collect()
    assert sorted(map(tuple, rows)) == [(911, "L1", 1), (912, "L2", 2)]
    assert spark.read.parquet(result.quarantine_path).count() == 0


def test_quoted_fields_survive_and_surplus_fields_are_quarantined(spark, scratch):
    path = os.path.join(scratch, "leads.csv")
    rows = ['L1,"Fairs, ""big"" ones"', 'L2,"two\nlines"', "L3,Referral"]
    with open(path, "w", encoding="utf-8") as file:
        file.write(LEADS_HEADER + "".join(f"{row}{LEAD_END}{',more' if row[:2] == 'L3' else ''}\n" for row in rows))
    result = load_raw_leads(spark, path, os.path.join(scratch, "out"), multi_line=True)
    accepted = spark.read.parquet(result.accepted_path).select("lead_id", "lead_source").collect()
    assert sorted(map(tuple, accepted)) == [("L1", 'Fairs, "big" ones'), ("L2", "two\nlines")]
    rejected = spark.read.parquet(result.quarantine_path).select("lead_id", "reason").collect()
    assert list(map(tuple, rejected)) == [("L3", "surplus_field")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_no_surplus_field_is_lost(spark, scratch, multi_line):
    path = os.path.join(scratch, "leads.csv")
    rows = [f"L1,Referral{LEAD_END}", f"L2,Referral{LEAD_END},,late note", f'L3,"a, ""b"", c"{LEAD_END}', f"L4,Referral{LEAD_END},", "L5,Referral,2024-01-01,,,,Yes"]
    with open(path, "w", encoding="utf-8") as file:
        file.write(LEADS_HEADER + "\n".join(rows) + "\n")
    result = load_raw_leads(spark, path, os.path.join(scratch, "out"), multi_line=multi_line)
    assert sorted(r["lead_id"] for r in spark.read.parquet(result.accepted_path).collect()) == ["L1", "L3", "L5"]
    rejected = spark.read.parquet(result.quarantine_path).select("lead_id", "reason", "whole_row").collect()
    assert sorted(map(tuple, rejected)) == [("L2", "surplus_field", rows[1]), ("L4", "surplus_field", rows[3])]


def test_jobs_do_not_grow_with_the_number_of_files(spark, scratch):
    """Also covers a compressed file, a byte-order mark and columns in another order."""
    jobs = []
    for count in (3, 40):
        folder = os.path.join(scratch, f"files-{count}")
        os.mkdir(folder)
        for k in range(count):
            text = f"{LEADS_HEADER}L{k},Referral{LEAD_END}\n"
            if k == 1:
                text = f"\ufefflead_source,lead_id,date_created,converted\nReferral,L{k},2024-01-01,Yes\n"
            opened = gzip.open(f"{folder}/{k}.csv.gz", "wt", encoding="utf-8") if k == 2 else open(f"{folder}/{k}.csv", "w", encoding="utf-8")
            with opened as file:
                file.write(text)
        spark.sparkContext.setJobGroup(folder, "loading")
        result = load_raw_leads(spark, folder, os.path.join(scratch, f"out-{count}"), "csv")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder)))
        assert sorted(r["lead_id"] for r in spark.read.parquet(result.accepted_path).collect()) == sorted(f"L{k}" for k in range(count))
    spark.sparkContext._jsc.clearJobGroup()
    assert jobs[1] <= jobs[0] + 1  # Spark lists very many paths in one more job


def test_lead_facts_equal_cleaned_leads_without_a_median_job(spark, monkeypatch):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "raw_leads.parquet"))
    whole = cleaning.clean_leads(raw)
    monkeypatch.setattr(cleaning, "source_medians", None)  # would fail if it were called
    facts = cleaning.clean_lead_facts(raw)
    assert "response_hours" not in facts.columns
    assert facts.exceptAll(whole.select(*facts.columns)).isEmpty() and facts.count() == whole.count()


def test_products_of_billions_are_exact(spark):
    counts = spark.createDataFrame([("a", 3_000_000_000, 10_000_000_000), ("b", 1_000_000_000, 10_000_000_000)], "s string, w long, n long")
    total = counts.crossJoin(counts.agg(F.sum("w").alias("all_w"), F.sum("n").alias("all_n")))
    index = overview.exact_ratio(overview.exact_product("w", "all_n"), overview.exact_product("n", "all_w"), 0, 100)
    assert {r[0]: r[1] for r in total.select("s", index).collect()} == {"a": 150.0, "b": 50.0}
    gap = response.exact_product("w", "all_n") - response.exact_product("all_w", "n")
    assert {r[0]: int(r[1]) for r in total.select("s", gap).collect()} == {"a": 2 * 10**19, "b": -2 * 10**19}


def test_headline_figures_of_no_leads(spark):
    row = overview.overall_kpis(cleaning.clean_leads(spark.createDataFrame([], RAW_LEADS))).first()
    assert (row.total_leads, row.total_converted, row.conversion_rate_pct) == (0, 0, None)
