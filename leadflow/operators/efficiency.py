"""Sales efficiency: speed segments, high-value deals, fast-but-lost leads, per-source efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import speed_fast_slow
from leadflow.functions.measures import exact_ratio, mean_hours, mean_value, revenue0, won_count
from leadflow.operators.ranking import equal_count_tile, global_rank
from leadflow.schema import FAST_RESPONSE_HOURS, REVENUE_TYPE
from leadflow.functions import sqltext as _q


def _n():
    return F.count(F.lit(1))


def _won():
    return F.col("converted") == F.lit("Yes")


def source_speed_segments(leads: DataFrame, threshold=FAST_RESPONSE_HOURS) -> DataFrame:
    """Conversion and average won deal per (source, fast/slow response)."""
    return (
        leads.groupBy("lead_source", speed_fast_slow("response_hours", threshold).alias("response_speed"))
        .agg(
            _n().alias("leads"),
            won_count().alias("converted"),
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
            mean_value(F.when(_won(), F.col("deal_value")), 0).alias("avg_deal_value"),
        )
        .orderBy(
            F.col("conversion_rate_pct").desc_nulls_last(),
            F.col("lead_source").asc_nulls_first(),
            "response_speed",
        )
    )


def deal_value_tiles(leads: DataFrame, tiles: int = 4) -> DataFrame:
    """Every valued lead with its global rank by (deal_value, lead_id) and its value tile."""
    valued = leads.where(F.col("deal_value").isNotNull()).select("lead_id", "lead_source", "deal_value")
    ranked = global_rank(valued, ["deal_value", "lead_id"], "deal_rank")
    return ranked.select(
        "lead_id", "lead_source", "deal_value", "deal_rank",
        equal_count_tile(F.col("deal_rank"), F.col("_rank_total"), tiles).alias("tile"),
    )


def high_value_deals(leads: DataFrame, tiles: int = 4) -> DataFrame:
    """Per source: count, mean and sum of the deals in the top value tile."""
    valued = leads.where(F.col("deal_value").isNotNull()).select("lead_id", "lead_source", "deal_value")
    ranked = global_rank(valued, ["deal_value", "lead_id"], "deal_rank")
    top_size = F.floor(F.col("_rank_total") / tiles)
    top = ranked.where(F.col("deal_rank") > F.col("_rank_total") - top_size)
    return (
        top.groupBy("lead_source")
        .agg(
            _n().alias("high_value_deals"),
            mean_value("deal_value", 0).alias("avg_deal_value"),
            F.sum("deal_value").cast(REVENUE_TYPE).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("lead_source").asc_nulls_first())
    )


def fast_response_losses(leads: DataFrame, threshold=FAST_RESPONSE_HOURS) -> DataFrame:
    """Unconverted leads contacted within the target, by source and final stage."""
    lost = leads.where((F.col("converted") == F.lit("No")) & (F.col("response_hours") <= threshold))
    return (
        lost.groupBy("lead_source", F.col("sales_stage").alias("furthest_stage"))
        .agg(_n().alias("leads"), mean_hours().alias("avg_response_hours"))
        .orderBy(
            F.col("leads").desc(),
            F.col("lead_source").asc_nulls_first(),
            F.col("furthest_stage").asc_nulls_first(),
        )
    )


def source_efficiency(leads: DataFrame) -> DataFrame:
    """Per source: conversion, mean response, mean won deal and revenue per lead (0 if none)."""
    return (
        leads.groupBy("lead_source")
        .agg(
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
            mean_hours().alias("avg_response_hours"),
            mean_value(F.when(_won(), F.col("deal_value")), 0).alias("avg_deal_value"),
            exact_ratio(revenue0(), _n(), 0).alias("revenue_per_lead"),
        )
        .orderBy(F.col("revenue_per_lead").desc_nulls_last(), F.col("lead_source").asc_nulls_first())
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

SOURCE_SPEED_SEGMENTS_SQL = _q.with_clean_leads(f"""
SELECT lead_source, CASE WHEN response_hours <= 1 THEN 'Fast (≤1hr)' ELSE 'Slow (>1hr)' END AS response_speed,
       count(*) AS leads, {_q.WON_SUM} AS converted, {_q.RATE} AS conversion_rate_pct,
       {_q.WON_DEAL} AS avg_deal_value
FROM clean_leads GROUP BY 1, 2""")

DEAL_VALUE_TILES_SQL = _q.with_clean_leads("""
SELECT lead_id, lead_source, deal_value,
       row_number() OVER (ORDER BY deal_value, lead_id) AS deal_rank,
       CAST(ntile(4) OVER (ORDER BY deal_value, lead_id) AS INTEGER) AS tile
FROM clean_leads WHERE deal_value IS NOT NULL""")

HIGH_VALUE_DEALS_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS high_value_deals, {_q.ratio('sum(deal_value)', 'count(*)', 0)} AS avg_deal_value,
       CAST(sum(deal_value) AS DECIMAL(22,0)) AS total_revenue
FROM (SELECT *, ntile(4) OVER (ORDER BY deal_value, lead_id) AS t FROM clean_leads WHERE deal_value IS NOT NULL)
WHERE t = 4 GROUP BY lead_source""")

FAST_RESPONSE_LOSSES_SQL = _q.with_clean_leads(f"""
SELECT lead_source, sales_stage AS furthest_stage, count(*) AS leads, {_q.HOURS} AS avg_response_hours
FROM clean_leads WHERE converted = 'No' AND response_hours <= 1 GROUP BY 1, 2""")

SOURCE_EFFICIENCY_SQL = _q.with_clean_leads(f"""
SELECT lead_source, {_q.RATE} AS conversion_rate_pct, {_q.HOURS} AS avg_response_hours,
       {_q.WON_DEAL} AS avg_deal_value, {_q.ratio('sum(coalesce(deal_value, 0))', 'count(*)', 0)} AS revenue_per_lead
FROM clean_leads GROUP BY lead_source""")
