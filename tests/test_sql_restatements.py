"""Every query with a plain-SQL restatement returns the same rows as DuckDB running it."""

import os

import pytest

from leadflow import jobs
from leadflow.operators import audits, cleaning, closing, efficiency, funnel, lifecycle, losses, overview, reports, response, trends
from leadflow.plans import deletions
from tests.compare import assert_same, duck
from tests.conftest import data_root

RESTATED = {
    "cleaned_leads": cleaning.CLEAN_LEADS_SQL,
    "source_median_response": cleaning.SOURCE_MEDIAN_RESPONSE_SQL,
    "duplicate_leads": audits.DUPLICATE_LEADS_SQL,
    "null_audit": audits.NULL_AUDIT_SQL,
    "category_values": audits.CATEGORY_VALUES_SQL,
    "deal_value_consistency": audits.DEAL_VALUE_CONSISTENCY_SQL,
    "response_outliers": audits.RESPONSE_OUTLIERS_SQL,
    "date_range": audits.DATE_RANGE_SQL,
    "orphan_history": audits.ORPHAN_HISTORY_SQL,
    "stage_date_violations": audits.STAGE_DATE_VIOLATIONS_SQL,
    "constraint_violations": audits.CONSTRAINT_VIOLATIONS_SQL,
    "final_stage_mismatch": audits.FINAL_STAGE_MISMATCH_SQL,
    "skipped_stages": audits.SKIPPED_STAGES_SQL,
    "leads_without_history": audits.LEADS_WITHOUT_HISTORY_SQL,
    "funnel_monotonicity": funnel.FUNNEL_MONOTONICITY_SQL,
    "first_stage_entries": funnel.FIRST_STAGE_ENTRIES_SQL,
    "funnel_reach": funnel.FUNNEL_REACH_SQL,
    "funnel_dropoff": funnel.FUNNEL_DROPOFF_SQL,
    "stage_to_close_rate": funnel.STAGE_TO_CLOSE_RATE_SQL,
    "lead_journey_summary": funnel.LEAD_JOURNEY_SUMMARY_SQL,
    "time_in_stage": funnel.TIME_IN_STAGE_SQL,
    "stage_velocity_by_source": funnel.STAGE_VELOCITY_BY_SOURCE_SQL,
    "funnel_by_source": funnel.FUNNEL_BY_SOURCE_SQL,
    "days_to_close_by_source": funnel.DAYS_TO_CLOSE_BY_SOURCE_SQL,
    "stage_reach_by_response_bucket": funnel.STAGE_REACH_BY_RESPONSE_BUCKET_SQL,
    "cohort_funnel_by_month": funnel.COHORT_FUNNEL_BY_MONTH_SQL,
    "open_lead_aging": funnel.OPEN_LEAD_AGING_SQL,
    "stage_conversion_matrix": funnel.STAGE_CONVERSION_MATRIX_SQL,
    "overall_kpis": overview.OVERALL_KPIS_SQL,
    "source_overview": overview.SOURCE_OVERVIEW_SQL,
    "final_stage_distribution": overview.FINAL_STAGE_DISTRIBUTION_SQL,
    "source_performance": overview.SOURCE_PERFORMANCE_SQL,
    "source_performance_index": overview.SOURCE_PERFORMANCE_INDEX_SQL,
    "revenue_per_lead": overview.REVENUE_PER_LEAD_SQL,
    "conversion_by_response_bucket": response.CONVERSION_BY_RESPONSE_BUCKET_SQL,
    "fast_vs_slow_conversion": response.FAST_VS_SLOW_CONVERSION_SQL,
    "response_by_outcome": response.RESPONSE_BY_OUTCOME_SQL,
    "response_by_source": response.RESPONSE_BY_SOURCE_SQL,
    "conversion_by_source_and_bucket": response.CONVERSION_BY_SOURCE_AND_BUCKET_SQL,
    "sla_breaches_by_month": response.SLA_BREACHES_BY_MONTH_SQL,
    "response_speed_uplift": response.RESPONSE_SPEED_UPLIFT_SQL,
    "monthly_trend": trends.MONTHLY_TREND_SQL,
    "quarterly_trend": trends.QUARTERLY_TREND_SQL,
    "month_over_month": trends.MONTH_OVER_MONTH_SQL,
    "source_mix_by_month": trends.SOURCE_MIX_BY_MONTH_SQL,
    "year_over_year_monthly": trends.YEAR_OVER_YEAR_MONTHLY_SQL,
    "monthly_source_conversion": trends.MONTHLY_SOURCE_CONVERSION_SQL,
    "quarterly_revenue_by_source": trends.QUARTERLY_REVENUE_BY_SOURCE_SQL,
    "source_speed_segments": efficiency.SOURCE_SPEED_SEGMENTS_SQL,
    "deal_value_tiles": efficiency.DEAL_VALUE_TILES_SQL,
    "high_value_deals": efficiency.HIGH_VALUE_DEALS_SQL,
    "fast_response_losses": efficiency.FAST_RESPONSE_LOSSES_SQL,
    "source_efficiency": efficiency.SOURCE_EFFICIENCY_SQL,
    "report_source_performance": reports.REPORT_SOURCE_PERFORMANCE_SQL,
    "report_monthly_trend": reports.REPORT_MONTHLY_TREND_SQL,
    "report_stage_funnel": reports.REPORT_STAGE_FUNNEL_SQL,
    "report_stage_dropoff": reports.REPORT_STAGE_DROPOFF_SQL,
    "report_response_time": reports.REPORT_RESPONSE_TIME_SQL,
    "report_lead_detail": reports.REPORT_LEAD_DETAIL_SQL,
    "time_to_close_curve": closing.TIME_TO_CLOSE_CURVE_SQL,
    "lead_version_history": lifecycle.LEAD_VERSION_HISTORY_SQL,
    "stage_standing_by_month": lifecycle.STAGE_STANDING_BY_MONTH_SQL,
    "lead_owner_response_ranking": lifecycle.LEAD_OWNER_RESPONSE_RANKING_SQL,
    "clean_leads_audit": audits.CLEAN_LEADS_AUDIT_SQL,
    "loss_reasons_by_stage": losses.LOSS_REASONS_BY_STAGE_SQL,
    "rep_workload_by_month": losses.REP_WORKLOAD_BY_MONTH_SQL,
    "monthly_conversion_drivers": trends.MONTHLY_CONVERSION_DRIVERS_SQL,
    "monthly_trend_revisions": trends.MONTHLY_TREND_REVISIONS_SQL,
    "purge_deleted_leads": deletions.PURGE_DELETED_LEADS_SQL,
    "stage_profiles": funnel.STAGE_PROFILES_SQL,
}

# The odd tables carry NULLs, repeated rows and repeated keys; sf0.01 is the regular set.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(RESTATED))
def test_matches_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    con = duck(tables_dir)
    assert_same(getattr(jobs, name)(spark, tables_dir), con, RESTATED[name])
