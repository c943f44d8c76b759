"""Declared table layouts and the fixed business domains of the lead funnel."""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages in order; position + 1 is the stage_order.
FUNNEL_STAGES = (
    "Initial Contact",
    "Qualified Lead",
    "Sales Meeting",
    "Proposal Sent",
    "Deal Closed",
)

# The five lead channels, as published.
LEAD_SOURCES = ("Website Form", "Social Media", "Email Marketing", "Paid Ads", "Referral")

# Response-time bands: (label, inclusive upper bound in hours). The last band is open.
# Labels use the en dash (U+2013).
RESPONSE_BUCKETS = (
    ("0–1 hr", 1),
    ("1–4 hrs", 4),
    ("4–24 hrs", 24),
    ("24+ hrs", None),
)
BUCKET_LABELS = tuple(label for label, _ in RESPONSE_BUCKETS)

# Response speed labels: form A (within / after one hour) and form B (fast / slow, U+2264).
SPEED_WITHIN = "Within 1 Hour"
SPEED_AFTER = "After 1 Hour"
SPEED_FAST = "Fast (≤1hr)"
SPEED_SLOW = "Slow (>1hr)"

# The response-time target in hours and the outlier limit (30 days).
FAST_RESPONSE_HOURS = 1
OUTLIER_HOURS = 720

# Declared column limits of the lead and history tables.
MAX_LEAD_ID = 10
MAX_LEAD_SOURCE = 50
MAX_STAGE = 30
CONVERTED_VALUES = ("Yes", "No")

HOURS_TYPE = T.DecimalType(6, 1)
MONEY_TYPE = T.DecimalType(12, 0)
REVENUE_TYPE = T.DecimalType(22, 0)

RAW_LEADS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("first_contact_time", T.DateType()),
        T.StructField("response_hours", HOURS_TYPE),
        T.StructField("sales_stage", T.StringType()),
        T.StructField("converted", T.StringType()),
        T.StructField("deal_value", MONEY_TYPE),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

STAGE_HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("stage_order", T.ByteType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("first_contact_time", T.DateType()),
        T.StructField("response_hours", HOURS_TYPE),
        T.StructField("response_bucket", T.StringType()),
        T.StructField("sales_stage", T.StringType()),
        T.StructField("converted", T.StringType()),
        T.StructField("deal_value", MONEY_TYPE),
        T.StructField("month", T.StringType()),
        T.StructField("month_num", T.ByteType()),
    ]
)

LEAD_COLUMNS = tuple(f.name for f in LEADS.fields)
RAW_COLUMNS = tuple(f.name for f in RAW_LEADS.fields)
HISTORY_COLUMNS = tuple(f.name for f in STAGE_HISTORY.fields)
