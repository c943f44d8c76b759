"""Loading export files: schema, validation order, quarantine, distinct accepted rows, reruns."""

import csv
import os

from pyspark.sql import functions as F

from leadflow.sources.loaders import load_raw_leads, load_stage_history

LEAD_HEADER = ["lead_id", "lead_source", "date_created", "first_contact_time", "response_hours",
               "sales_stage", "converted", "deal_value", "exported_at"]

# Invented export rows; several are deliberately broken to exercise each rule.
LEAD_ROWS = [
    ["L000000001", "Referral", "2024-01-05", "2024-01-05", "0.1", "Deal Closed", "Yes", "9000", "2024-02-01 10:00:00"],
    ["L000000001", "Referral", "2024-01-05", "2024-01-05", "0.1", "Deal Closed", "Yes", "9000", "2024-02-01 10:00:00"],
    ["L000000002", "Email Marketing – nurture «x»", "2024-01-06", "", "", "Qualified Lead", "No", "", "2024-02-01 10:00:00"],
    ["", "Referral", "2024-01-07", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L0000000034", "Referral", "2024-01-07", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000004", "", "2024-01-07", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000005", "x" * 51, "2024-01-07", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000006", "Paid Ads", "", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000007", "Paid Ads", "2024-01-07", "", "1.0", "s" * 31, "No", "", "2024-02-01 10:00:00"],
    ["L000000008", "Paid Ads", "2024-01-07", "", "1.0", "Initial Contact", "yes", "", "2024-02-01 10:00:00"],
    ["L000000009", "Paid Ads", "not a date", "", "1.0", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000010", "Paid Ads", "2024-01-07", "", "123456.7", "Initial Contact", "No", "", "2024-02-01 10:00:00"],
    ["L000000011", "Paid Ads", "2024-01-07", "", "2.5", "Initial Contact", "No", "12.5", "2024-02-01 10:00:00"],
]
EXPECTED_REASONS = {
    3: "lead_id_not_null", 4: "lead_id_max_10", 5: "lead_source_not_null", 6: "lead_source_max_50",
    7: "date_created_not_null", 8: "sales_stage_max_30", 9: "converted_enum", 10: "date_created_type",
    11: "response_hours_type", 12: "deal_value_type",
}


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_lead_load_quarantines_by_first_failed_rule(spark, scratch):
    src = os.path.join(scratch, "leads.csv")
    write_csv(src, LEAD_HEADER, LEAD_ROWS)
    out = os.path.join(scratch, "out")
    result = load_raw_leads(spark, [src], out)
    accepted = spark.read.parquet(result.accepted_path)
    quarantine = spark.read.parquet(result.quarantine_path)
    assert accepted.schema["response_hours"].dataType.simpleString() == "decimal(6,1)"
    assert sorted(r.lead_id for r in accepted.collect()) == ["L000000001", "L000000002"]
    got = {(r.lead_id, r.reason) for r in quarantine.collect()}
    want = {(LEAD_ROWS[i][0] or None, reason) for i, reason in EXPECTED_REASONS.items()}
    assert got == want
    (row,) = accepted.where(F.col("lead_id") == "L000000002").collect()
    assert row.lead_source == "Email Marketing – nurture «x»" and row.first_contact_time is None
    # A rerun over the same file gives the same tables.
    load_raw_leads(spark, [src], out)
    assert spark.read.parquet(result.accepted_path).count() == 2
    assert spark.read.parquet(result.quarantine_path).count() == len(EXPECTED_REASONS)


def test_lead_load_from_parquet_keeps_every_row_accounted(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(os.path.join(tables, "raw_leads.parquet"))
    result = load_raw_leads(spark, [os.path.join(tables, "raw_leads.parquet")], os.path.join(scratch, "o"))
    accepted = spark.read.parquet(result.accepted_path)
    quarantined = spark.read.parquet(result.quarantine_path).count()
    rejected_distinct = raw.count() - raw.distinct().count()
    assert accepted.count() + quarantined <= raw.count()
    assert accepted.count() == accepted.distinct().count()
    assert accepted.count() + quarantined + rejected_distinct >= raw.count()


def test_history_load_assigns_stable_ids(spark, scratch):
    src = os.path.join(scratch, "history.csv")
    header = ["lead_id", "stage", "stage_order", "entry_date", "recorded_at"]
    rows = [
        ["L1", "Initial Contact", "1", "2024-01-01", "2024-01-01 09:00:00"],
        ["L1", "Qualified Lead", "2", "2024-01-04", "2024-01-04 09:00:00"],
        ["L1", "Qualified Lead", "2", "2024-01-04", "2024-01-04 09:00:00"],
        ["L2", "Initial Contact", "1", "2024-01-02", "2024-01-02 09:00:00"],
        ["L3", "Initial Contact", "7", "2024-01-02", "2024-01-02 09:00:00"],
        ["L4", "", "1", "2024-01-02", "2024-01-02 09:00:00"],
        ["L5", "Initial Contact", "x", "2024-01-02", "2024-01-02 09:00:00"],
    ]
    write_csv(src, header, rows)
    out = os.path.join(scratch, "h")
    first = load_stage_history(spark, [src], out)
    ids1 = sorted(map(tuple, spark.read.parquet(first.accepted_path).collect()))
    reasons = {r.lead_id: r.reason for r in spark.read.parquet(first.quarantine_path).collect()}
    assert reasons == {"L3": "stage_order_range", "L4": "stage_not_null", "L5": "stage_order_type"}
    assert len(ids1) == 4 and len({r[0] for r in ids1}) == 4
    load_stage_history(spark, [src], out)
    ids2 = sorted(map(tuple, spark.read.parquet(first.accepted_path).collect()))
    assert ids1 == ids2
