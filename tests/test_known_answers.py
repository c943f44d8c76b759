"""Audits and groupings against answers worked out by hand from the ten made-up leads."""

import datetime as dt
from decimal import Decimal

import pytest

from leadflow.operators import audits, cleaning, efficiency, funnel, overview, reports, response, trends
from leadflow.schema import FUNNEL_STAGES
from tests.fixtures import EXPORT, history_df, history_rows, raw_df, raw_rows

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return raw_df(spark).cache()


@pytest.fixture(scope="module")
def leads(raw):
    return cleaning.clean_leads(raw).cache()


@pytest.fixture(scope="module")
def history(spark):
    return history_df(spark).cache()


def rows(df, *cols):
    return {tuple(r) for r in (df.select(*cols) if cols else df).collect()}


def entry(number, lead, order, stage=None):
    return (number, lead, stage or FUNNEL_STAGES[order - 1], order, DAY, EXPORT)


def test_audits_of_the_raw_leads(spark, raw):
    repeated = raw_df(spark, raw_rows() + raw_rows()[:1] * 2)
    assert rows(audits.duplicate_leads(repeated)) == {("L01", 3)}
    nulls = {c: n for c, n in audits.null_audit(raw).first().asDict().items() if n}
    assert nulls == {"null_first_contact_time": 3, "null_response_hours": 2, "null_deal_value": 4}
    values = rows(audits.category_values(raw))
    assert len(values) == 15 and ("lead_source", "referral") in values and ("converted", "Yes") in values
    assert rows(audits.deal_value_consistency(raw)) == {("Yes", 6, 4), ("No", 4, None)}
    assert rows(audits.response_outliers(raw)) == {("L08", "Social Media", Decimal("720.1"))}
    assert rows(audits.date_range(raw)) == {(dt.date(2024, 1, 5), dt.date(2025, 1, 2))}


def test_broken_rules_are_counted_one_by_one(spark):
    broken = [
        ("L01", None, DAY, None, None, "Deal Closed", "yes", None, EXPORT),
        ("L1234567890", "Referral", DAY, None, None, "Deal Closed", "No", None, EXPORT),
    ]
    raw = raw_df(spark, raw_rows() + broken)
    history = history_df(spark, [*history_rows(), (1, "X", None, 6, None, EXPORT)])
    found = {r[:2]: r.violations for r in audits.constraint_violations(raw, history).collect()}
    assert len(found) == 19
    assert {rule for rule, n in found.items() if n} == {
        ("raw_leads", "lead_id_unique"), ("raw_leads", "lead_id_max_10"), ("raw_leads", "lead_source_not_null"),
        ("raw_leads", "converted_enum"), ("stage_history", "history_id_unique"), ("stage_history", "lead_id_foreign_key"),
        ("stage_history", "stage_not_null"), ("stage_history", "stage_order_range"), ("stage_history", "entry_date_not_null"),
    }
    assert set(found.values()) == {0, 1}


def test_audits_of_the_history(spark, raw, leads):
    uneven = history_df(spark, [entry(1, "A", 1), entry(2, "A", 3), entry(3, "B", 2), entry(4, "C", 2)])
    assert [r.is_valid for r in funnel.funnel_monotonicity(uneven).collect()][:3] == [True, False, True]
    skipped = {(r.lead_id, r.max_stage_order, r.stages_present, *r.missing_stages) for r in audits.skipped_stages(uneven).collect()}
    assert skipped == {("A", 3, 2, 2), ("B", 2, 1, 1), ("C", 2, 1, 1)}
    changed = [r for r in history_rows() if r[1] != "L07"] + [entry(98, "L05", 3), entry(99, "X", 1)]
    changed = history_df(spark, changed)
    assert rows(audits.final_stage_mismatch(leads, changed)) == {("L05", "Qualified Lead", 2, 3)}
    assert rows(audits.leads_without_history(leads, changed), "lead_id") == {("L07",)}
    assert rows(audits.orphan_history(changed, raw), "history_id", "lead_id") == {(99, "X")}


def test_response_times(leads):
    hours = [None if h is None else Decimal(h) for h in ("0.1", "24.0", "1.0", "720.1")]
    assert rows(response.response_by_outcome(leads)) == {("Yes", 6.0, *hours[:2]), ("No", 480.4, *hours[2:])}
    assert rows(response.response_by_source(leads)) == {
        ("Referral", 2.4, Decimal("0.1"), Decimal("4.6"), 1, 33.3),
        ("Website Form", 9.7, Decimal("1.0"), Decimal("24.0"), 1, 33.3),
        ("Social Media", 720.1, Decimal("720.0"), Decimal("720.1"), 0, 0.0),  # 720.05, rounded up
        ("Email Marketing", 1.1, Decimal("1.1"), Decimal("1.1"), 0, 0.0),
        ("Paid Ads", None, None, None, 0, 0.0),
    }
    segments = efficiency.source_speed_segments(leads)
    assert rows(segments, "lead_source", "leads", "converted", "conversion_rate_pct", "avg_deal_value") == {
        ("Referral", 1, 1, 100.0, 9000.0), ("Referral", 2, 2, 100.0, 5000.0), ("Website Form", 1, 0, 0.0, None),
        ("Website Form", 2, 2, 100.0, 5500.0), ("Social Media", 2, 0, 0.0, None), ("Paid Ads", 1, 0, 0.0, None),
        ("Email Marketing", 1, 1, 100.0, None),
    }


def test_periods(leads):
    months = [
        (2024, 1, "Jan 2024", 3, 3, 100.0, 14000, 2.4), (2024, 2, "Feb 2024", 2, 1, 50.0, 9000, 12.5),
        (2024, 4, "Apr 2024", 3, 1, 33.3, 2000, 481.4), (2024, 12, "Dec 2024", 1, 0, 0.0, 0, None),
        (2025, 1, "Jan 2025", 1, 1, 100.0, 0, 1.1),
    ]
    assert [tuple(r) for r in trends.monthly_trend(leads).collect()] == months
    assert rows(reports.report_monthly_trend(leads)) == {m[:-1] for m in months}
    assert [tuple(r) for r in trends.quarterly_trend(leads).collect()] == [
        (2024, "Q1", 5, 4, 80.0, 23000), (2024, "Q2", 3, 1, 33.3, 2000), (2024, "Q4", 1, 0, 0.0, 0), (2025, "Q1", 1, 1, 100.0, 0),
    ]
    assert [tuple(r)[2:] for r in trends.source_mix_by_month(leads).collect()] == [
        ("Jan 2024", "Referral", 3), ("Feb 2024", "Website Form", 2), ("Apr 2024", "Social Media", 2),
        ("Apr 2024", "Website Form", 1), ("Dec 2024", "Paid Ads", 1), ("Jan 2025", "Email Marketing", 1),
    ]


def test_sources_and_stages(leads, history):
    assert rows(reports.report_source_performance(leads)) == {
        ("Referral", 3, 3, 100.0, 7000.0, 14000, 2.4), ("Website Form", 3, 2, 66.7, 5500.0, 11000, 9.7),
        ("Social Media", 2, 0, 0.0, None, 0, 720.1), ("Paid Ads", 1, 0, 0.0, None, 0, None),
        ("Email Marketing", 1, 1, 100.0, None, 0, 1.1),
    }
    assert rows(overview.final_stage_distribution(leads)) == {("Deal Closed", 6, 60.0), *((s, 1, 10.0) for s in FUNNEL_STAGES[:4])}
    assert rows(reports.report_stage_funnel(history)) == {(s, k, 11 - k) for k, s in enumerate(FUNNEL_STAGES, 1)}
    assert rows(funnel.funnel_by_source(leads, history)) == {
        ("Referral", 3, 3, 3, 3, 3, 3), ("Website Form", 3, 3, 2, 2, 2, 3), ("Social Media", 2, 1, 1, 0, 0, 2),
        ("Paid Ads", 1, 1, 1, 1, 0, 1), ("Email Marketing", 1, 1, 1, 1, 1, 1),
    }
    stays = [tuple(r)[1:] for r in funnel.time_in_stage(history).collect()]
    assert stays[:4] == [(1, 10, 9, 3.0), (2, 9, 8, 3.0), (3, 8, 7, 3.0), (4, 7, 6, 3.0)]
    assert rows(funnel.days_to_close_by_source(leads, history)) == {
        ("Referral", 3, 12.0, 12, 12), ("Website Form", 2, 12.0, 12, 12), ("Email Marketing", 1, 12.0, 12, 12),
    }
