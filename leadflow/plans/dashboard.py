"""Publishing the dashboard datasets, the end-to-end refresh, and SQL views."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import cleaning, overview, reports
from leadflow.operators.funnel import stage_counts
from leadflow.plans.parallel import run_all
from leadflow.plans.quality import data_quality_report
from leadflow.schema import RAW_LEADS, STAGE_HISTORY
from leadflow.sources.loaders import load_raw_leads, load_stage_history, read_typed
from leadflow.sources.sinks import committed_versions, read_current, version_path, write_table

# Dataset name -> builder over (cleaned leads, stage history).
DATASETS = {
    "kpis": lambda leads, history: overview.overall_kpis(leads),
    "source_performance": lambda leads, history: reports.report_source_performance(leads),
    "monthly_trend": lambda leads, history: reports.report_monthly_trend(leads),
    "stage_funnel": lambda leads, history: reports.report_stage_funnel(history),
    "stage_dropoff": lambda leads, history: reports.report_stage_dropoff(history),
    "response_time": lambda leads, history: reports.report_response_time(leads),
    "lead_detail": lambda leads, history: reports.report_lead_detail(leads, history),
}


def export_dashboard_datasets(spark: SparkSession, leads: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Write each dashboard dataset to ``out_dir/<dataset>`` (replacing the previous export)
    and return the manifest ``(dataset, row_count)`` counted from what was written."""
    # Two datasets start from the leads at each stage: a row per stage, counted once.
    counts = stage_counts(history)
    reached = spark.createDataFrame(counts.collect(), counts.schema)
    given = {"stage_funnel": reached, "stage_dropoff": reached}
    paths = run_all(
        {
            name: (lambda name=name, build=build: write_table(build(leads, given.get(name, history)), posixpath.join(out_dir, name)))
            for name, build in DATASETS.items()
        }
    )
    parts = [
        spark.read.parquet(paths[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "row_count")
        for name in DATASETS
    ]
    manifest = parts[0]
    for part in parts[1:]:
        manifest = manifest.unionByName(part)
    return manifest


def write_clean_leads(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the raw export, write the cleaned leads table to ``out_dir/leads`` and read it back."""
    path = write_table(cleaning.clean_leads(raw), posixpath.join(out_dir, "leads"))
    return spark.read.parquet(path)


def current_release(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete release under ``out_dir``, or None before the first.

    It holds ``loaded`` (accepted and quarantined rows), ``clean/leads``, ``quality`` and
    ``dashboard``, all from the same input files.
    """
    pointer = read_current(spark, out_dir)
    return None if pointer is None else posixpath.join(out_dir, pointer.first()["release"])


def _point_to(spark: SparkSession, out_dir: str, release: str) -> None:
    """Make ``release`` the current one, in a single step: the commit of a one-row table."""
    versions = committed_versions(spark, out_dir)
    pointer = spark.createDataFrame([(release,)], "release string").coalesce(1)
    pointer.write.mode("overwrite").parquet(version_path(out_dir, versions[-1] + 1 if versions else 1))


def refresh_dashboard(spark: SparkSession, raw_paths, history_paths, out_dir: str, fmt: str | None = None) -> DataFrame:
    """Load both exports, clean the leads, run the audits and publish the dashboard.

    All tables go to a new release folder, which becomes the current release when every
    one of them is complete (see ``current_release``). A run that stops at any point
    leaves the previous release as it was, and a rerun makes a whole new one with the same
    results. Audits report and never stop the run. Earlier releases, and the folders of
    stopped runs, are kept for the operator to expire.
    """
    release = f"releases/{uuid.uuid4().hex[:12]}"
    folder = posixpath.join(out_dir, release)
    loaded_dir = posixpath.join(folder, "loaded")
    loads = run_all(
        {
            "raw": lambda: load_raw_leads(spark, raw_paths, loaded_dir, fmt),
            "history": lambda: load_stage_history(spark, history_paths, loaded_dir, fmt),
        }
    )
    raw = spark.read.parquet(loads["raw"].accepted_path)
    history = spark.read.parquet(loads["history"].accepted_path)
    leads = write_clean_leads(spark, raw, posixpath.join(folder, "clean"))
    # Audits report on the files as given, before rejected rows and repeats are taken out.
    given = read_typed(spark, raw_paths, RAW_LEADS, fmt), read_typed(spark, history_paths, STAGE_HISTORY, fmt)
    published = run_all(
        {
            "quality": lambda: data_quality_report(spark, *given, posixpath.join(folder, "quality")),
            "dashboard": lambda: export_dashboard_datasets(spark, leads, history, posixpath.join(folder, "dashboard")),
        }
    )
    _point_to(spark, out_dir, release)
    return published["dashboard"]


# SQL names of the cleaned tables and the six report views.
VIEW_NAMES = {
    "sales_leads": None,
    "lead_stage_history": None,
    "vw_source_performance": lambda leads, history: reports.report_source_performance(leads),
    "vw_monthly_trend": lambda leads, history: reports.report_monthly_trend(leads),
    "vw_pipeline_funnel": lambda leads, history: reports.report_stage_funnel(history),
    "vw_pipeline_dropoff": lambda leads, history: reports.report_stage_dropoff(history),
    "vw_response_time": lambda leads, history: reports.report_response_time(leads),
    "vw_full_data": lambda leads, history: reports.report_lead_detail(leads, history),
}


def register_sql_views(spark: SparkSession, leads: DataFrame, history: DataFrame) -> DataFrame:
    """Register the cleaned tables and report views as temporary views (replacing earlier
    definitions); return each view name with its row count, computed through SQL."""
    for name, build in VIEW_NAMES.items():
        if name == "sales_leads":
            df = leads
        elif name == "lead_stage_history":
            df = history
        else:
            df = build(spark.table("sales_leads"), spark.table("lead_stage_history"))
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}") for name in VIEW_NAMES
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
