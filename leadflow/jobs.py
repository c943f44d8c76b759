"""Batch jobs over a folder holding the CRM tables (one Parquet dataset per table).

Each job takes ``(spark, tables_dir)``, reads ``raw_leads`` and/or
``stage_history`` from that folder, and returns the result as a lazy DataFrame
(a few jobs run a small preparatory Spark job first, noted in their operators).
Jobs over cleaned leads clean the raw export on the way; the end-to-end
``refresh_dashboard`` pipeline instead cleans once and reuses the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import hashlib

from leadflow.operators import (
    approx,
    audits,
    cleaning,
    closing,
    efficiency,
    funnel,
    lifecycle,
    losses,
    overview,
    propensity,
    reports,
    response,
    trends,
)
from leadflow.plans import dashboard, deletions, quality, stage_profiles as profiles, stored_views
from leadflow.session import work_dir
from leadflow.sources import loaders, sinks
from leadflow.sources.tables import (
    read_funnel_stages,
    read_lead_losses,
    read_lead_owners,
    read_lead_sources,
    read_raw_leads,
    read_response_buckets,
    read_sales_reps,
    read_stage_history,
    table_path,
)

REPORT_DATABASE = "leadflow"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_leads(spark, tables_dir)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stage_history(spark, tables_dir)


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_leads(_raw(spark, tables_dir))


def _lead_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads for jobs that read no response hours, nor anything derived from them."""
    return cleaning.clean_lead_facts(_raw(spark, tables_dir))


def _written_leads(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Cleaned leads, written once for jobs that read them several times."""
    return dashboard.write_clean_leads(spark, _raw(spark, tables_dir), out)


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a writing job keeps its tables: a folder per job and input folder, under the
    session's shared checkpoint folder, so that reruns replace their own output."""
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, job, tag)


# Cleaning -------------------------------------------------------------------

def cleaned_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned leads table, one row per lead."""
    return _leads(spark, tables_dir)


def source_median_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medians used to fill missing hours: per cleaned source, before any filling."""
    return cleaning.source_median_response(_raw(spark, tables_dir))


# Audits of the raw inputs ---------------------------------------------------

def duplicate_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead ids on two or more raw rows, with their total row count."""
    return audits.duplicate_leads(_raw(spark, tables_dir))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the NULL count of every column (NULLs on empty input)."""
    return audits.null_audit(_raw(spark, tables_dir))


def category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored value of the categorical columns, NULL included."""
    return audits.category_values(_raw(spark, tables_dir))


def deal_value_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored outcome: rows, and rows with a positive deal value (NULL if all are NULL)."""
    return audits.deal_value_consistency(_raw(spark, tables_dir))


def response_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (lead, source, hours) with recorded hours strictly above the limit."""
    return audits.response_outliers(_raw(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last creation date."""
    return audits.date_range(_raw(spark, tables_dir))


def orphan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose lead_id matches no raw lead row."""
    return audits.orphan_history(_history(spark, tables_dir), _raw(spark, tables_dir))


def funnel_monotonicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags a stage reached by more leads than the stage before it (equal counts pass)."""
    return funnel.funnel_monotonicity(_history(spark, tables_dir))


def stage_date_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage entries dated before the lead's previous stage entry (same day passes unless ``strict``)."""
    return audits.stage_date_violations(_history(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the declared column, domain and key rules, one row per (table, rule)."""
    return audits.constraint_violations(_raw(spark, tables_dir), _history(spark, tables_dir))


def final_stage_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads whose final stage differs from the furthest stage in their history."""
    return audits.final_stage_mismatch(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def skipped_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose history reaches a stage without every earlier stage."""
    return audits.skipped_stages(_history(spark, tables_dir))


def leads_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads with no stage-history row at all."""
    return audits.leads_without_history(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


# Overview and sources -------------------------------------------------------

def overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: leads, conversions, conversion rate, revenue, average deal, average response."""
    return overview.overall_kpis(_leads(spark, tables_dir))


def source_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: leads, conversions, conversion rate and revenue (NULL if no values)."""
    return overview.source_overview(_lead_facts(spark, tables_dir))


def final_stage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per final stage and their share of all leads; unknown stages sort first."""
    return overview.final_stage_distribution(_lead_facts(spark, tables_dir))


def source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source scorecard with each source's share of all revenue."""
    return overview.source_performance(_leads(spark, tables_dir))


def source_performance_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's conversion against the lead-weighted company rate, 100 = average."""
    return overview.source_performance_index(_lead_facts(spark, tables_dir))


def revenue_per_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue over all leads of each source (converted or not)."""
    return overview.revenue_per_lead(_lead_facts(spark, tables_dir))


# Response time --------------------------------------------------------------

def conversion_by_response_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response band (NULL is a group): leads, conversions, rate and mean hours."""
    return response.conversion_by_response_bucket(_leads(spark, tables_dir))


def fast_vs_slow_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads contacted within the target against all others (NULL hours count as after)."""
    return response.fast_vs_slow_conversion(_leads(spark, tables_dir))


def response_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, fastest and slowest response per stored outcome value."""
    return response.response_by_outcome(_leads(spark, tables_dir))


def response_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: mean, fastest and slowest response and the share contacted in time."""
    return response.response_by_source(_leads(spark, tables_dir))


def conversion_by_source_and_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per (source, response band); NULLs are groups."""
    return response.conversion_by_source_and_bucket(_leads(spark, tables_dir))


def response_speed_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: conversion of leads contacted within the target minus that of the others."""
    return response.response_speed_uplift(_leads(spark, tables_dir))


def sla_breaches_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month and source: leads contacted later than the target."""
    return response.sla_breaches_by_month(_leads(spark, tables_dir))


# Funnel ---------------------------------------------------------------------

def first_stage_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (lead, stage_order): earliest and latest entry and the number of rows."""
    return funnel.first_stage_entries(_history(spark, tables_dir))


def funnel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads reaching each stage present, in stage order."""
    return funnel.funnel_reach(_history(spark, tables_dir))


def funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads lost against the nearest lower stage present; the first row has no rate."""
    return funnel.funnel_dropoff(_history(spark, tables_dir))


def funnel_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads per source reaching each stage, one column per stage."""
    return funnel.funnel_by_source(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def time_in_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days from entering each stage to entering the lead's next higher stage."""
    return funnel.time_in_stage(_history(spark, tables_dir))


def stage_velocity_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """time_in_stage for history of cleaned leads, split by their source."""
    return funnel.stage_velocity_by_source(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def stage_to_close_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the leads reaching each stage, the share that also reached the last stage."""
    return funnel.stage_to_close_rate(_history(spark, tables_dir))


def lead_journey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lead in the history: furthest stage, stages seen, rows and entry span."""
    return funnel.lead_journey_summary(_history(spark, tables_dir))


def stage_reach_by_response_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response band: how many of its leads with history reached each stage."""
    return funnel.stage_reach_by_response_bucket(_leads(spark, tables_dir), _history(spark, tables_dir))


def days_to_close_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from first stage-1 entry to first closing entry, per source of closed leads."""
    return funnel.days_to_close_by_source(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def cohort_funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly cohort of new leads: how many reached each stage and the close rate."""
    return funnel.cohort_funnel_by_month(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def stage_conversion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of funnel stages (from lower to higher): leads at the first, how many"""
    return funnel.stage_conversion_matrix(_history(spark, tables_dir))


def open_lead_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open leads (not converted and not at the last stage) by source, stage and age band."""
    return funnel.open_lead_aging(_lead_facts(spark, tables_dir))


def expand_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-history rows derived from leads alone: one per stage up to the final stage."""
    return funnel.expand_stage_history(_leads(spark, tables_dir))


def time_to_close_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's leads closed within any number of days, open leads counted fairly."""
    return closing.time_to_close_curve(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def closing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: open leads that should close in the next 90 days, and their revenue."""
    return closing.closing_forecast(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def closing_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per past month end and source: closings that the forecast would have promised within 90 days, and those that followed."""
    return closing.closing_forecast_backtest(_lead_facts(spark, tables_dir), _history(spark, tables_dir))


def stage_standing_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all leads stood in the funnel at the end of every month."""
    return lifecycle.stage_standing_by_month(_history(spark, tables_dir))


def lead_owner_response_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales reps ranked by the median response time of the leads they own."""
    owners, reps = read_lead_owners(spark, tables_dir), read_sales_reps(spark, tables_dir)
    return lifecycle.lead_owner_response_ranking(_leads(spark, tables_dir), owners, reps)


# Trends ---------------------------------------------------------------------

def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month: leads, conversions, rate, revenue (NULL as 0) and mean hours."""
    return trends.monthly_trend(_leads(spark, tables_dir))


def quarterly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation quarter: leads, conversions, rate and revenue (NULL as 0)."""
    return trends.quarterly_trend(_lead_facts(spark, tables_dir))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change and growth against the previous month present (gaps are not filled)."""
    return trends.month_over_month(_lead_facts(spark, tables_dir))


def source_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per creation month and source."""
    return trends.source_mix_by_month(_lead_facts(spark, tables_dir))


def year_over_year_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month against the same month one year earlier."""
    return trends.year_over_year_monthly(_lead_facts(spark, tables_dir))


def monthly_source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month and source: conversion rate and revenue (NULL as 0)."""
    return trends.monthly_source_conversion(_lead_facts(spark, tables_dir))


def quarterly_revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter and source: conversions, revenue and share of the quarter's revenue."""
    return trends.quarterly_revenue_by_source(_lead_facts(spark, tables_dir))


# Sales efficiency -----------------------------------------------------------

def source_speed_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion and average won deal per (source, fast/slow response)."""
    return efficiency.source_speed_segments(_leads(spark, tables_dir))


def high_value_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: count, mean and sum of the deals in the top value tile."""
    return efficiency.high_value_deals(_lead_facts(spark, tables_dir))


def deal_value_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valued lead with its global rank by (deal_value, lead_id) and its value tile."""
    return efficiency.deal_value_tiles(_lead_facts(spark, tables_dir))


def fast_response_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unconverted leads contacted within the target, by source and final stage."""
    return efficiency.fast_response_losses(_leads(spark, tables_dir))


def source_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: conversion, mean response, mean won deal and revenue per lead (0 if none)."""
    return efficiency.source_efficiency(_leads(spark, tables_dir))


# Dashboard datasets ---------------------------------------------------------

def report_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source performance; revenue counts missing values as zero and has no share."""
    return reports.report_source_performance(_leads(spark, tables_dir))


def report_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trend rows without the response column and without an order."""
    return reports.report_monthly_trend(_lead_facts(spark, tables_dir))


def report_stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct leads per stage present, unordered."""
    return reports.report_stage_funnel(_history(spark, tables_dir))


def report_stage_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-to-stage drop-off with the first stage shown as zero loss."""
    return reports.report_stage_dropoff(_history(spark, tables_dir))


def report_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per response band with the band's display position (0 if unknown)."""
    return reports.report_response_time(_leads(spark, tables_dir))


def report_lead_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned lead with flags, quarter, speed, pipeline start and close dates."""
    return reports.report_lead_detail(_leads(spark, tables_dir), _history(spark, tables_dir))


# Losses and workload ---------------------------------------------------------

def loss_reasons_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost leads per source, furthest stage and reason."""
    return losses.loss_reasons_by_stage(_lead_facts(spark, tables_dir), _history(spark, tables_dir), read_lead_losses(spark, tables_dir))


def rep_workload_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and new leads of every sales rep at the end of every month."""
    others = (read(spark, tables_dir) for read in (read_lead_losses, read_lead_owners, read_sales_reps))
    return losses.rep_workload_by_month(_history(spark, tables_dir), *others)


def monthly_conversion_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's conversion rate, and the rate that its mix of sources and response times would give."""
    return trends.monthly_conversion_drivers(_leads(spark, tables_dir))


def monthly_trend_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each creation month's figures as reported at every later month end, and how revenue changed."""
    return trends.monthly_trend_revisions(_raw(spark, tables_dir))


# Approximate aggregates and the propensity model ----------------------------

def approx_funnel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct leads per stage present; small stages are counted exactly."""
    return approx.approx_funnel_reach(_history(spark, tables_dir))


def approx_median_response_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the number of leads with hours and an approximate median (a stored value)."""
    return approx.approx_median_response_by_source(_leads(spark, tables_dir))


def approx_deal_value_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of valued deals and approximate 25th, 50th and 75th percentiles (stored values)."""
    return approx.approx_deal_value_quartiles(_lead_facts(spark, tables_dir))


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned lead with its converted flag, modelled propensity and split membership."""
    return propensity.conversion_propensity(_leads(spark, tables_dir))


# Jobs that write tables -----------------------------------------------------

def clean_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned leads table and return it as read back."""
    out = output_dir(spark, "clean_leads", tables_dir)
    return dashboard.write_clean_leads(spark, _raw(spark, tables_dir), out)


def lead_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every state that each lead has had, with its period, and return the table."""
    out = output_dir(spark, "lead_version_history", tables_dir)
    return spark.read.parquet(sinks.write_table(lifecycle.lead_version_history(_raw(spark, tables_dir)), out))


def clean_leads_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every column of the cleaned leads, and write the distinct values of the listed columns."""
    out = output_dir(spark, "clean_leads_audit", tables_dir)
    leads = _written_leads(spark, tables_dir, out)
    sinks.write_table(audits.listed_values(leads), f"{out}/values")
    lists = (read(spark, tables_dir) for read in (read_lead_sources, read_funnel_stages, read_response_buckets))
    return audits.clean_leads_audit(leads, *lists)


def load_raw_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the lead export files, write accepted rows and the quarantine; return accepted rows."""
    out = output_dir(spark, "load_raw_leads", tables_dir)
    result = loaders.load_raw_leads(spark, [table_path(tables_dir, "raw_leads")], out)
    return spark.read.parquet(result.accepted_path)


def load_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the stage-history files, write accepted rows and the quarantine; return accepted rows."""
    out = output_dir(spark, "load_stage_history", tables_dir)
    result = loaders.load_stage_history(spark, [table_path(tables_dir, "stage_history")], out)
    return spark.read.parquet(result.accepted_path)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nine audits, keep each one's detail rows as a table, and return the report of finding counts."""
    out = output_dir(spark, "data_quality_report", tables_dir)
    return quality.data_quality_report(spark, _raw(spark, tables_dir), _history(spark, tables_dir), out)


def export_dashboard_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven dashboard datasets, each to its own folder, and return the manifest of row counts."""
    out = output_dir(spark, "export_dashboard_datasets", tables_dir)
    return dashboard.export_dashboard_datasets(spark, _written_leads(spark, tables_dir, out), _history(spark, tables_dir), out)


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both exports, clean, audit and publish the dashboard; return the export manifest."""
    out = output_dir(spark, "refresh_dashboard", tables_dir)
    return dashboard.refresh_dashboard(
        spark, [table_path(tables_dir, "raw_leads")], [table_path(tables_dir, "stage_history")], out
    )


def register_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the cleaned tables and report views for SQL users; return each view with its row count."""
    out = output_dir(spark, "register_sql_views", tables_dir)
    return dashboard.register_sql_views(spark, _written_leads(spark, tables_dir, out), _history(spark, tables_dir))


def publish_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned leads, the stage history and six report views in the catalogue's database ``leadflow``."""
    out = output_dir(spark, "publish_report_views", tables_dir)
    return stored_views.publish_report_views(spark, _leads(spark, tables_dir), _history(spark, tables_dir), REPORT_DATABASE, out)


def purge_deleted_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history, owners and losses without leads deleted from the CRM; return what went."""
    tables = {
        "stage_history": _history(spark, tables_dir),
        "lead_owners": read_lead_owners(spark, tables_dir),
        "lead_losses": read_lead_losses(spark, tables_dir),
    }
    return deletions.purge_deleted_leads(spark, _raw(spark, tables_dir), tables, output_dir(spark, "purge_deleted_leads", tables_dir))


def stage_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored stage profile of every lead up to date with new history rows, and return the profiles."""
    return profiles.update_stage_profiles(spark, output_dir(spark, "stage_profiles", tables_dir), _history(spark, tables_dir))


def upsert_lead_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the lead export into a fresh current-leads table in two batches (split by a
    hash of lead and export time, so both batches carry late and early snapshots) and
    return the resulting table."""
    from leadflow.session import fresh_dir

    root = fresh_dir(spark, "current_leads")
    raw = _raw(spark, tables_dir)
    split = F.pmod(F.xxhash64("lead_id", "exported_at"), F.lit(2)) == 0
    sinks.merge_lead_snapshots(spark, root, raw.where(split))
    return sinks.merge_lead_snapshots(spark, root, raw.where(~split))
