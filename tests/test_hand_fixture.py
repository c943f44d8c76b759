"""Cleaning and the business queries on ten hand-built leads with known answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow.operators import cleaning, efficiency, funnel, overview, reports, response, trends
from tests.fixtures import history_df, history_rows, raw_df


@pytest.fixture(scope="module")
def leads(spark):
    return cleaning.clean_leads(raw_df(spark)).cache()


@pytest.fixture(scope="module")
def history(spark):
    return history_df(spark).cache()


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning_steps(leads):
    rows = by_key(leads, "lead_id")
    assert rows["L03"].deal_value is None and rows["L10"].deal_value is None
    assert rows["L03"].converted == "Yes"
    assert rows["L03"].response_hours == Decimal("2.4")  # median of 0.1 and 4.6, rounded up
    assert rows["L09"].response_hours is None
    assert str(rows["L03"].first_contact_time) == "2024-01-31"
    assert str(rows["L04"].first_contact_time) == "2024-02-29"
    assert rows["L09"].first_contact_time is None
    assert rows["L02"].lead_source == "Referral" and rows["L02"].sales_stage == "Deal Closed"
    assert rows["L07"].lead_source == "Social Media"
    assert rows["L04"].response_bucket == "4–24 hrs" and rows["L06"].response_bucket == "1–4 hrs"
    assert rows["L05"].response_bucket == "0–1 hr" and rows["L09"].response_bucket is None
    assert rows["L10"].month == "Jan 2025" and rows["L10"].month_num == 1


def test_cleaning_is_idempotent_on_clean_rows(leads):
    export_time = F.lit("2025-06-01 12:00:00").cast("timestamp_ntz")
    again = cleaning.clean_leads(leads.withColumn("exported_at", export_time))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, leads.collect()))


def test_overall_kpis(leads):
    (k,) = overview.overall_kpis(leads).collect()
    assert (k.total_leads, k.total_converted, k.conversion_rate_pct) == (10, 6, 60.0)
    assert k.total_revenue == 25000 and k.avg_deal_value == 6250.0 and k.avg_response_hours == 164.1


def test_source_performance_and_index(leads):
    perf = by_key(overview.source_performance(leads), "lead_source")
    assert perf["Referral"].conversion_rate_pct == 100.0 and perf["Referral"].total_revenue == 14000
    assert perf["Referral"].revenue_share_pct == 56.0 and perf["Website Form"].revenue_share_pct == 44.0
    assert perf["Website Form"].conversion_rate_pct == 66.7 and perf["Paid Ads"].total_revenue is None
    index = by_key(overview.source_performance_index(leads), "lead_source")
    assert index["Referral"].performance_index == 167.0
    assert index["Email Marketing"].performance_index == 167.0
    assert index["Website Form"].performance_index == 111.0
    assert index["Paid Ads"].performance_index == 0.0


def test_revenue_per_lead_and_efficiency(leads):
    rpl = by_key(overview.revenue_per_lead(leads), "lead_source")
    eff = by_key(efficiency.source_efficiency(leads), "lead_source")
    assert rpl["Referral"].revenue_per_lead == 4667.0 and rpl["Website Form"].revenue_per_lead == 3667.0
    assert rpl["Paid Ads"].revenue_per_lead is None and eff["Paid Ads"].revenue_per_lead == 0.0


def test_response_buckets_and_speed(leads):
    buckets = by_key(reports.report_response_time(leads), "response_bucket")
    assert [(buckets[b].total_leads, buckets[b].converted, buckets[b].bucket_order)
            for b in ("0–1 hr", "1–4 hrs", "4–24 hrs", "24+ hrs")] == [(2, 1, 1), (3, 3, 2), (2, 2, 3), (2, 0, 4)]
    assert (buckets[None].total_leads, buckets[None].bucket_order) == (1, 0)
    speed = by_key(response.fast_vs_slow_conversion(leads), "response_speed")
    assert (speed["Within 1 Hour"].total_leads, speed["Within 1 Hour"].conversion_rate_pct) == (2, 50.0)
    assert (speed["After 1 Hour"].total_leads, speed["After 1 Hour"].conversion_rate_pct) == (8, 62.5)


def test_funnel_and_dropoff(history):
    reach = [r.leads_reached for r in funnel.funnel_reach(history).collect()]
    assert reach == [10, 9, 8, 7, 6]
    drop = funnel.funnel_dropoff(history).collect()
    assert [r.drop_off_rate_pct for r in drop] == [None, 10.0, 11.1, 12.5, 14.3]
    shown = reports.report_stage_dropoff(history).collect()
    assert [r.drop_off_rate_pct for r in shown] == [0.0, 10.0, 11.1, 12.5, 14.3]


def test_month_over_month(leads):
    rows = trends.month_over_month(leads).collect()
    assert [r.leads for r in rows] == [3, 2, 3, 1, 1]
    assert [r.mom_growth_pct for r in rows] == [None, -33.3, 50.0, -66.7, 0.0]


def test_high_value_deals_tie_breaks_on_lead_id(leads):
    rows = efficiency.high_value_deals(leads).collect()
    assert [(r.lead_source, r.high_value_deals, r.total_revenue) for r in rows] == [("Website Form", 1, 9000)]


def test_fast_response_losses(leads):
    rows = efficiency.fast_response_losses(leads).collect()
    assert [(r.lead_source, r.furthest_stage, r.leads, r.avg_response_hours) for r in rows] == [
        ("Website Form", "Qualified Lead", 1, 1.0)
    ]


def test_lead_detail(leads, history):
    rows = reports.report_lead_detail(leads, history).collect()
    assert len(rows) == 10
    closed = [r for r in rows if r.converted == "Yes"]
    assert all(r.days_to_close == 12 for r in closed) and len(closed) == 6
    assert all(r.days_to_close is None for r in rows if r.converted == "No")


def test_repeated_closing_row_multiplies_detail_not_funnel(spark, leads):
    rows = history_rows()
    extra = rows + [(999, "L01", "Deal Closed", 5, rows[4][4], rows[4][5])]
    history = history_df(spark, extra)
    assert [r.leads_reached for r in funnel.funnel_reach(history).collect()] == [10, 9, 8, 7, 6]
    assert reports.report_lead_detail(leads, history).count() == 11


def test_counts_add_up(leads):
    total = leads.count()
    for df, col in [
        (overview.source_overview(leads), "total_leads"),
        (response.conversion_by_response_bucket(leads), "total_leads"),
        (overview.final_stage_distribution(leads), "lead_count"),
        (trends.monthly_trend(leads), "total_leads"),
    ]:
        assert sum(r[col] for r in df.collect()) == total


def test_stage_date_violations_strict(spark):
    import datetime as dt

    from leadflow.operators import audits

    base = dt.datetime(2024, 1, 1, 9)
    rows = [
        (1, "A", "Initial Contact", 1, dt.date(2024, 1, 5), base),
        (2, "A", "Qualified Lead", 2, dt.date(2024, 1, 5), base),  # same day as stage 1
        (3, "B", "Initial Contact", 1, dt.date(2024, 1, 5), base),
        (4, "B", "Sales Meeting", 3, dt.date(2024, 1, 4), base),  # earlier than stage 1
    ]
    history = history_df(spark, rows)
    assert [(r.lead_id, r.stage_order) for r in audits.stage_date_violations(history).collect()] == [("B", 3)]
    strict = sorted((r.lead_id, r.stage_order) for r in audits.stage_date_violations(history, strict=True).collect())
    assert strict == [("A", 2), ("B", 3)]
