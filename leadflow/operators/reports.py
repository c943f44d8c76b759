"""The datasets behind the dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import bucket_order, canonical_stage, quarter_label, speed_fast_slow
from leadflow.functions.measures import exact_ratio, mean_hours, mean_value, revenue0, won_count
from leadflow.operators.funnel import stage_counts, with_previous_stage
from leadflow.schema import FUNNEL_STAGES, LEAD_COLUMNS
from leadflow.functions import sqltext as _q


def _n():
    return F.count(F.lit(1))


def _won():
    return F.col("converted") == F.lit("Yes")


def report_source_performance(leads: DataFrame) -> DataFrame:
    """Per-source performance; revenue counts missing values as zero and has no share."""
    return leads.groupBy("lead_source").agg(
        _n().alias("total_leads"),
        won_count().alias("converted_leads"),
        exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
        mean_value(F.when(_won(), F.col("deal_value")), 0).alias("avg_deal_value"),
        revenue0().alias("total_revenue"),
        mean_hours().alias("avg_response_hours"),
    )


def report_monthly_trend(leads: DataFrame) -> DataFrame:
    """The monthly trend rows without the response column and without an order."""
    return leads.groupBy(F.year("date_created").alias("year"), "month_num", F.col("month").alias("month_label")).agg(
        _n().alias("total_leads"),
        won_count().alias("conversions"),
        exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
        revenue0().alias("monthly_revenue"),
    )


def report_stage_funnel(history: DataFrame) -> DataFrame:
    """Distinct leads per stage present, unordered."""
    return stage_counts(history).select(
        canonical_stage("stage_order").alias("stage"), "stage_order", "leads_reached"
    )


def report_stage_dropoff(history: DataFrame) -> DataFrame:
    """Stage-to-stage drop-off with the first stage shown as zero loss."""
    prev = with_previous_stage(stage_counts(history))
    dropped = F.col("_prev") - F.col("leads_reached")
    return prev.select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order",
        "leads_reached",
        F.coalesce(dropped, F.lit(0)).cast("long").alias("leads_dropped"),
        F.when(F.col("_prev").isNull(), F.lit(0.0))
        .otherwise(exact_ratio(dropped, "_prev", 1, 100))
        .alias("drop_off_rate_pct"),
    ).orderBy("stage_order")


def report_response_time(leads: DataFrame) -> DataFrame:
    """Conversion per response band with the band's display position (0 if unknown)."""
    return leads.groupBy("response_bucket").agg(
        _n().alias("total_leads"),
        won_count().alias("converted"),
        exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
    ).select(
        "response_bucket",
        bucket_order("response_bucket").alias("bucket_order"),
        "total_leads",
        "converted",
        "conversion_rate_pct",
    )


def report_lead_detail(leads: DataFrame, history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Every cleaned lead with flags, quarter, speed, pipeline start and close dates.

    The stage tests are applied to the history before the left joins, so leads
    without those stages keep one row with NULL dates; repeated stage rows
    multiply the lead, as a drill-down over raw entries should. Repeats are first
    collapsed to (lead, date, count) by a partial aggregation, so a lead with a
    huge history is a handful of rows in the joins, and the multiplicity is
    restored by exploding after the join.
    """
    last = len(stages)

    def entries(order: int, name: str) -> DataFrame:
        return (
            history.where(F.col("stage_order") == order)
            .groupBy("lead_id", F.col("entry_date").alias(name))
            .agg(F.count(F.lit(1)).alias(f"_{name}_n"))
        )

    detail = leads.join(entries(1, "pipeline_start_date"), "lead_id", "left").join(
        entries(last, "close_date"), "lead_id", "left"
    )
    copies = F.coalesce(F.col("_pipeline_start_date_n"), F.lit(1)) * F.coalesce(F.col("_close_date_n"), F.lit(1))
    detail = detail.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    cols = []
    for c in LEAD_COLUMNS:
        cols.append(c)
        if c == "converted":
            cols.append(F.when(_won(), F.lit(1)).otherwise(F.lit(0)).alias("converted_flag"))
    return detail.select(
        *cols,
        quarter_label("month_num").alias("quarter"),
        speed_fast_slow("response_hours").alias("response_speed"),
        "pipeline_start_date",
        "close_date",
        F.datediff("close_date", "pipeline_start_date").alias("days_to_close"),
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

REPORT_SOURCE_PERFORMANCE_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS total_leads, {_q.WON_SUM} AS converted_leads, {_q.RATE} AS conversion_rate_pct,
       {_q.WON_DEAL} AS avg_deal_value, {_q.REV0} AS total_revenue, {_q.HOURS} AS avg_response_hours
FROM clean_leads GROUP BY lead_source""")

REPORT_MONTHLY_TREND_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, month AS month_label, count(*) AS total_leads,
       {_q.WON_SUM} AS conversions, {_q.RATE} AS conversion_rate_pct, {_q.REV0} AS monthly_revenue
FROM clean_leads GROUP BY 1, 2, 3""")

REPORT_STAGE_FUNNEL_SQL = f"""
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, count(DISTINCT lead_id) AS leads_reached
FROM stage_history GROUP BY stage_order"""

REPORT_STAGE_DROPOFF_SQL = f"""
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, leads_reached,
       coalesce(prev - leads_reached, 0) AS leads_dropped,
       coalesce({_q.ratio('prev - leads_reached', 'prev', 1, 100)}, 0.0) AS drop_off_rate_pct
FROM (SELECT *, lag(leads_reached) OVER (ORDER BY stage_order) AS prev
      FROM (SELECT stage_order, count(DISTINCT lead_id) AS leads_reached FROM stage_history GROUP BY stage_order))"""

REPORT_RESPONSE_TIME_SQL = _q.with_clean_leads(f"""
SELECT response_bucket,
       CASE response_bucket WHEN '0–1 hr' THEN 1 WHEN '1–4 hrs' THEN 2 WHEN '4–24 hrs' THEN 3
                            WHEN '24+ hrs' THEN 4 ELSE 0 END AS bucket_order,
       count(*) AS total_leads, {_q.WON_SUM} AS converted, {_q.RATE} AS conversion_rate_pct
FROM clean_leads GROUP BY response_bucket""")

REPORT_LEAD_DETAIL_SQL = _q.with_clean_leads(f"""
SELECT c.lead_id, c.lead_source, c.date_created, c.first_contact_time, c.response_hours, c.response_bucket,
       c.sales_stage, c.converted, CASE WHEN c.converted = 'Yes' THEN 1 ELSE 0 END AS converted_flag,
       c.deal_value, c.month, c.month_num, {_q.QUARTER.replace('month_num', 'c.month_num')} AS quarter,
       CASE WHEN c.response_hours <= 1 THEN 'Fast (≤1hr)' ELSE 'Slow (>1hr)' END AS response_speed,
       s1.entry_date AS pipeline_start_date, s5.entry_date AS close_date,
       CAST(s5.entry_date - s1.entry_date AS INTEGER) AS days_to_close
FROM clean_leads c
LEFT JOIN stage_history s1 ON s1.lead_id = c.lead_id AND s1.stage_order = 1
LEFT JOIN stage_history s5 ON s5.lead_id = c.lead_id AND s5.stage_order = 5""")
