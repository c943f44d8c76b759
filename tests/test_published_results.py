"""Known result tables, rebuilt from inputs with the same counts.

Only marginal counts are known, so each table gets its own input: leads with the
given number of conversions per channel (or per response band), and a stage
history with the given number of leads reaching each stage. The rows are made up
for the test.
"""

import datetime as dt
from decimal import Decimal

from leadflow.operators import funnel, overview, response
from leadflow.schema import FUNNEL_STAGES, LEADS, STAGE_HISTORY

SOURCES = [  # channel, leads, converted, expected rate
    ("Referral", 60, 42, 70.0),
    ("Website Form", 164, 66, 40.2),
    ("Email Marketing", 85, 27, 31.8),
    ("Paid Ads", 100, 24, 24.0),
    ("Social Media", 91, 17, 18.7),
]
BANDS = [  # band, leads, converted, expected rate, hours used for its leads
    ("0–1 hr", 82, 45, 54.9, "0.5"),
    ("1–4 hrs", 167, 66, 39.5, "2.0"),
    ("4–24 hrs", 221, 61, 27.6, "12.0"),
    ("24+ hrs", 30, 4, 13.3, "48.0"),
]
REACHED = [500, 382, 292, 221, 176]  # leads reaching each stage
DROP_OFF = [None, 23.6, 23.6, 24.3, 20.4]


def lead(i, source, won, hours, bucket):
    return (f"L{i:05d}", source, dt.date(2024, 1 + i % 12, 1), None, Decimal(hours), bucket,
            "Deal Closed" if won else "Qualified Lead", "Yes" if won else "No",
            Decimal(5000) if won else None, None, None)


def test_source_conversion_rates(spark):
    rows, i = [], 0
    for source, n, w, _ in SOURCES:
        for k in range(n):
            rows.append(lead(i, source, k < w, "2.0", "1–4 hrs"))
            i += 1
    got = {r.lead_source: r.conversion_rate_pct for r in overview.source_overview(spark.createDataFrame(rows, LEADS)).collect()}
    assert got == {s: rate for s, _, _, rate in SOURCES}
    (k,) = overview.overall_kpis(spark.createDataFrame(rows, LEADS)).collect()
    assert (k.total_leads, k.total_converted, k.conversion_rate_pct) == (500, 176, 35.2)


def test_response_band_rates(spark):
    rows, i = [], 0
    for band, n, w, _, hours in BANDS:
        for k in range(n):
            rows.append(lead(i, "Referral", k < w, hours, band))
            i += 1
    got = {r.response_bucket: r.conversion_rate_pct
           for r in response.conversion_by_response_bucket(spark.createDataFrame(rows, LEADS)).collect()}
    assert got == {b: rate for b, _, _, rate, _ in BANDS}


def test_stage_dropoff(spark):
    rows, hid = [], 0
    for stage_order, reached in enumerate(REACHED, start=1):
        for k in range(reached):
            hid += 1
            day = dt.date(2024, 1, 1) + dt.timedelta(days=stage_order)
            rows.append((hid, f"L{k:05d}", FUNNEL_STAGES[stage_order - 1], stage_order, day,
                         dt.datetime.combine(day, dt.time(9))))
    drop = funnel.funnel_dropoff(spark.createDataFrame(rows, STAGE_HISTORY)).collect()
    assert [r.leads_reached for r in drop] == REACHED
    assert [r.drop_off_rate_pct for r in drop] == DROP_OFF
    assert [r.leads_dropped for r in drop] == [0, 118, 90, 71, 45]
