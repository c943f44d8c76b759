"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from leadflow.schema import RAW_LEADS, STAGE_HISTORY, FUNNEL_STAGES

D = dt.date
EXPORT = dt.datetime(2025, 6, 1, 12, 0)

# Ten invented leads exercising casing, medians, bucket edges, leap day, NULLs and ties.
HAND_LEADS = [
    ("L01", "Referral", D(2024, 1, 5), D(2024, 1, 5), "0.1", "Deal Closed", "Yes", 9000),
    ("L02", "referral", D(2024, 1, 20), D(2024, 1, 20), "4.6", "DEAL CLOSED", "Yes", 5000),
    ("L03", "Referral", D(2024, 1, 31), None, None, "Deal Closed", "Yes", 0),
    ("L04", "Website Form", D(2024, 2, 28), None, "24.0", "Deal Closed", "Yes", 9000),
    ("L05", "Website Form", D(2024, 2, 10), D(2024, 2, 10), "1.0", "Qualified Lead", "No", None),
    ("L06", "Website Form", D(2024, 4, 1), D(2024, 4, 1), "4.0", "Deal Closed", "Yes", 2000),
    ("L07", "social media", D(2024, 4, 15), D(2024, 5, 15), "720.0", "Initial Contact", "No", None),
    ("L08", "Social Media", D(2024, 4, 30), D(2024, 5, 30), "720.1", "Sales Meeting", "No", None),
    ("L09", "Paid Ads", D(2024, 12, 31), None, None, "Proposal Sent", "No", None),
    ("L10", "Email Marketing", D(2025, 1, 2), D(2025, 1, 2), "1.1", "Deal Closed", "Yes", -300),
]


def raw_rows(leads=HAND_LEADS, exported_at=EXPORT):
    return [
        (lid, src, created, contact, None if h is None else Decimal(h), stage, conv,
         None if v is None else Decimal(v), exported_at)
        for lid, src, created, contact, h, stage, conv, v in leads
    ]


def history_rows(leads=HAND_LEADS):
    """Stages 1..final for each lead, stage k entered 3 * (k - 1) days after creation."""
    rows, hid = [], 0
    for lid, _src, created, _c, _h, stage, _conv, _v in leads:
        final = [s.lower() for s in FUNNEL_STAGES].index(stage.strip().lower()) + 1
        for k in range(1, final + 1):
            hid += 1
            rows.append((hid, lid, FUNNEL_STAGES[k - 1], k, created + dt.timedelta(days=3 * (k - 1)),
                         dt.datetime.combine(created, dt.time(9)) + dt.timedelta(days=3 * (k - 1))))
    return rows


def raw_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else raw_rows(), RAW_LEADS)


def history_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else history_rows(), STAGE_HISTORY)
