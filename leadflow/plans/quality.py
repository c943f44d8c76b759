"""One job that runs every data-quality audit and publishes a table of finding counts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import audits, cleaning, funnel
from leadflow.plans.parallel import run_all
from leadflow.sources.sinks import write_table

# The nine checks, in report order, and how their finding count is read from the detail rows.
CHECKS = (
    "duplicate_leads",
    "null_audit",
    "response_outliers",
    "orphan_history",
    "funnel_monotonicity",
    "stage_date_violations",
    "constraint_violations",
    "final_stage_mismatch",
    "leads_without_history",
)


def _findings(name: str, detail: DataFrame) -> DataFrame:
    if name == "null_audit":
        total = sum((F.coalesce(F.col(c), F.lit(0)) for c in detail.columns), F.lit(0))
        value = F.sum(total)
    elif name == "funnel_monotonicity":
        value = F.sum((~F.col("is_valid")).cast("long"))
    elif name == "constraint_violations":
        value = F.sum("violations")
    else:
        value = F.count(F.lit(1))
    return detail.agg(F.coalesce(value, F.lit(0)).cast("long").alias("findings")).select(
        F.lit(name).alias("check_name"), "findings"
    )


def data_quality_report(
    spark: SparkSession, raw: DataFrame, history: DataFrame, out_dir: str, leads: DataFrame | None = None
) -> DataFrame:
    """Write each audit's detail rows to ``out_dir/audits/<check>`` and the report to
    ``out_dir/data_quality_report``; return the report as read back.

    Counts are taken from the written details, so the report and the kept rows
    always agree, and every check appears even with no findings.
    """
    def store(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(rows, posixpath.join(out_dir, name)))

    if leads is None:
        # Two audits read the cleaned leads; they are written once and read back.
        leads = store("lead_facts", cleaning.clean_lead_facts(raw))
    # Three audits need only one row per lead of the history, without the costly set of stages.
    profiles = store("stage_profiles", funnel.lead_stage_profile(history).drop("stage_set", "history_rows"))
    details = run_all(
        {
            "lead_row_counts": lambda: store("lead_row_counts", audits.lead_row_counts(raw)),
            "duplicate_leads": lambda: store("audits/duplicate_leads", audits.duplicate_leads(raw)),
            "response_outliers": lambda: store("audits/response_outliers", audits.response_outliers(raw)),
            "orphan_history": lambda: store("audits/orphan_history", audits.orphan_history(history, raw)),
            "funnel_monotonicity": lambda: store("audits/funnel_monotonicity", funnel.funnel_monotonicity(history)),
            "stage_date_violations": lambda: store("audits/stage_date_violations", audits.stage_date_violations(profiles)),
            "final_stage_mismatch": lambda: store("audits/final_stage_mismatch", audits.final_stage_mismatch(leads, profiles)),
            "leads_without_history": lambda: store("audits/leads_without_history", audits.leads_without_history(leads, profiles)),
        }
    )
    # These two follow from what is stored by now, without another pass over the leads.
    counts = details.pop("lead_row_counts")
    nulls = counts.select(*[c for c in counts.columns if c.startswith("null_")])
    broken = audits.constraint_violations(raw, history, counts, details["duplicate_leads"], details["orphan_history"])
    details |= run_all(
        {
            "null_audit": lambda: store("audits/null_audit", nulls),
            "constraint_violations": lambda: store("audits/constraint_violations", broken),
        }
    )
    counted = [_findings(name, details[name]) for name in CHECKS]
    report = counted[0]
    for part in counted[1:]:
        report = report.unionByName(part)
    return store("data_quality_report", report.coalesce(1))
