"""Headline figures and lead-source performance over cleaned leads.

All groupings here have few keys (sources, stages), so each is one partial and
one final aggregation; totals across groups are windows over the grouped rows,
never a second scan of the leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.labels import funnel_position
from leadflow.functions.measures import exact_product, exact_ratio, mean_hours, mean_value, revenue, won_count
from leadflow.schema import FUNNEL_STAGES
from leadflow.functions import sqltext as _q


def _all():
    return Window.partitionBy()


def _won():
    return F.col("converted") == F.lit("Yes")


def _won_deal_value():
    return F.when(_won(), F.col("deal_value"))


def overall_kpis(leads: DataFrame) -> DataFrame:
    """One row: leads, conversions, conversion rate, revenue, average deal, average response."""
    return leads.agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.coalesce(won_count(), F.lit(0)).alias("total_converted"),
        exact_ratio(won_count(), F.count(F.lit(1)), 1, 100).alias("conversion_rate_pct"),
        revenue().alias("total_revenue"),
        mean_value("deal_value", 0).alias("avg_deal_value"),
        mean_hours().alias("avg_response_hours"),
    )


def source_overview(leads: DataFrame) -> DataFrame:
    """Per source: leads, conversions, conversion rate and revenue (NULL if no values)."""
    return (
        leads.groupBy("lead_source")
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            won_count().alias("converted"),
            exact_ratio(won_count(), F.count(F.lit(1)), 1, 100).alias("conversion_rate_pct"),
            revenue().alias("revenue"),
        )
        .orderBy(F.col("conversion_rate_pct").desc_nulls_last(), F.col("lead_source").asc_nulls_first())
    )


def final_stage_distribution(leads: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Leads per final stage and their share of all leads; unknown stages sort first."""
    grouped = leads.groupBy(F.col("sales_stage").alias("final_stage")).agg(
        F.count(F.lit(1)).alias("lead_count")
    )
    return (
        grouped.withColumn(
            "pct_of_total", exact_ratio("lead_count", F.sum("lead_count").over(_all()), 1, 100)
        )
        .orderBy(funnel_position("final_stage", stages), F.col("final_stage").asc_nulls_first())
    )


def source_performance(leads: DataFrame) -> DataFrame:
    """Per-source scorecard with each source's share of all revenue."""
    grouped = leads.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("total_leads"),
        won_count().alias("converted"),
        exact_ratio(won_count(), F.count(F.lit(1)), 1, 100).alias("conversion_rate_pct"),
        mean_value(_won_deal_value(), 0).alias("avg_deal_value"),
        revenue().alias("total_revenue"),
        mean_hours().alias("avg_response_hours"),
    )
    return grouped.withColumn(
        "revenue_share_pct",
        exact_ratio("total_revenue", F.sum("total_revenue").over(_all()), 1, 100),
    ).orderBy(F.col("conversion_rate_pct").desc_nulls_last(), F.col("lead_source").asc_nulls_first())


def source_performance_index(leads: DataFrame) -> DataFrame:
    """Each source's conversion against the lead-weighted company rate, 100 = average."""
    grouped = leads.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(won_count(), F.lit(0)).alias("w")
    )
    big_n = F.sum("n").over(_all())
    big_w = F.sum("w").over(_all())
    return (
        grouped.select(
            "lead_source",
            exact_ratio("w", "n", 1, 100).alias("conversion_rate_pct"),
            exact_ratio(big_w, big_n, 1, 100).alias("company_avg_pct"),
            exact_ratio(exact_product("w", big_n), exact_product("n", big_w), 0, 100).alias("performance_index"),
        )
        .orderBy(F.col("performance_index").desc_nulls_last(), F.col("lead_source").asc_nulls_first())
    )


def revenue_per_lead(leads: DataFrame) -> DataFrame:
    """Revenue over all leads of each source (converted or not)."""
    return (
        leads.groupBy("lead_source")
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            revenue().alias("total_revenue"),
        )
        .withColumn("revenue_per_lead", exact_ratio("total_revenue", "total_leads", 0))
        .orderBy(F.col("revenue_per_lead").desc_nulls_last(), F.col("lead_source").asc_nulls_first())
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

OVERALL_KPIS_SQL = _q.with_clean_leads(f"""
SELECT count(*) AS total_leads, coalesce({_q.WON_SUM}, 0) AS total_converted, {_q.RATE} AS conversion_rate_pct,
       {_q.REV} AS total_revenue, {_q.ratio('sum(deal_value)', 'count(deal_value)', 0)} AS avg_deal_value,
       {_q.HOURS} AS avg_response_hours
FROM clean_leads""")

SOURCE_OVERVIEW_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS total_leads, {_q.WON_SUM} AS converted, {_q.RATE} AS conversion_rate_pct,
       {_q.REV} AS revenue
FROM clean_leads GROUP BY lead_source""")

FINAL_STAGE_DISTRIBUTION_SQL = _q.with_clean_leads(f"""
SELECT sales_stage AS final_stage, count(*) AS lead_count,
       {_q.ratio('count(*)', '(SELECT count(*) FROM clean_leads)', 1, 100)} AS pct_of_total
FROM clean_leads GROUP BY sales_stage""")

SOURCE_PERFORMANCE_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS total_leads, {_q.WON_SUM} AS converted, {_q.RATE} AS conversion_rate_pct,
       {_q.WON_DEAL} AS avg_deal_value, {_q.REV} AS total_revenue, {_q.HOURS} AS avg_response_hours,
       {_q.ratio('sum(deal_value)', '(SELECT sum(deal_value) FROM clean_leads)', 1, 100)} AS revenue_share_pct
FROM clean_leads GROUP BY lead_source""")

SOURCE_PERFORMANCE_INDEX_SQL = _q.with_clean_leads(f"""
SELECT lead_source, {_q.ratio('w', 'n', 1, 100)} AS conversion_rate_pct,
       {_q.ratio('tw', 'tn', 1, 100)} AS company_avg_pct,
       {_q.ratio('w * tn', 'n * tw', 0, 100)} AS performance_index
FROM (SELECT lead_source, count(*) AS n, sum({_q.WON}) AS w FROM clean_leads GROUP BY lead_source) g,
     (SELECT count(*) AS tn, sum({_q.WON}) AS tw FROM clean_leads) t""")

REVENUE_PER_LEAD_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS total_leads, {_q.REV} AS total_revenue,
       {_q.ratio('sum(deal_value)', 'count(*)', 0)} AS revenue_per_lead
FROM clean_leads GROUP BY lead_source""")
