"""How response speed relates to conversion, over cleaned leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import speed_within_after
from leadflow.functions.measures import exact_product, exact_ratio, flag_sum, mean_hours, won_count
from leadflow.schema import FAST_RESPONSE_HOURS
from leadflow.functions import sqltext as _q

def _n():
    return F.count(F.lit(1))


def conversion_by_response_bucket(leads: DataFrame) -> DataFrame:
    """Per response band (NULL is a group): leads, conversions, rate and mean hours."""
    return (
        leads.groupBy("response_bucket")
        .agg(
            _n().alias("total_leads"),
            won_count().alias("converted"),
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
            mean_hours().alias("avg_response_hours"),
        )
        .orderBy(F.col("conversion_rate_pct").desc_nulls_last(), F.col("response_bucket").asc_nulls_first())
    )


def fast_vs_slow_conversion(leads: DataFrame, threshold=FAST_RESPONSE_HOURS) -> DataFrame:
    """Leads contacted within the target against all others (NULL hours count as after)."""
    return (
        leads.groupBy(speed_within_after("response_hours", threshold).alias("response_speed"))
        .agg(
            _n().alias("total_leads"),
            won_count().alias("converted"),
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
        )
        .orderBy(F.col("conversion_rate_pct").asc_nulls_first(), "response_speed")
    )


def response_by_outcome(leads: DataFrame) -> DataFrame:
    """Mean, fastest and slowest response per stored outcome value."""
    h = F.col("response_hours")
    return leads.groupBy("converted").agg(
        mean_hours().alias("avg_response_hours"),
        F.min(h).alias("min_response_hours"),
        F.max(h).alias("max_response_hours"),
    )


def response_by_source(leads: DataFrame, threshold=FAST_RESPONSE_HOURS) -> DataFrame:
    """Per source: mean, fastest and slowest response and the share contacted in time."""
    h = F.col("response_hours")
    within = flag_sum(h <= threshold)
    return (
        leads.groupBy("lead_source")
        .agg(
            mean_hours().alias("avg_response_hours"),
            F.min(h).alias("fastest_response"),
            F.max(h).alias("slowest_response"),
            within.alias("responded_within_1hr"),
            exact_ratio(within, _n(), 1, 100).alias("pct_within_1hr"),
        )
        .orderBy(F.col("avg_response_hours").asc_nulls_first(), F.col("lead_source").asc_nulls_first())
    )


def conversion_by_source_and_bucket(leads: DataFrame) -> DataFrame:
    """Conversion per (source, response band); NULLs are groups."""
    return leads.groupBy("lead_source", "response_bucket").agg(
        _n().alias("total_leads"),
        won_count().alias("converted"),
        exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
    )


def sla_breaches_by_month(leads: DataFrame, threshold=FAST_RESPONSE_HOURS) -> DataFrame:
    """Per creation month and source: leads contacted later than the target."""
    h = F.col("response_hours")
    breaches = flag_sum(h > threshold)
    unknown = flag_sum(h.isNull())
    return (
        leads.where(F.col("date_created").isNotNull())
        .groupBy(F.year("date_created").alias("year"), "month_num", "lead_source")
        .agg(
            _n().alias("leads"),
            breaches.alias("breaches"),
            unknown.alias("unknown_response"),
            exact_ratio(breaches, _n() - unknown, 1, 100).alias("breach_pct"),
        )
    )


def response_speed_uplift(leads: DataFrame, threshold=FAST_RESPONSE_HOURS, z: float = 1.96) -> DataFrame:
    """Per source: conversion of leads contacted within the target minus that of the others.

    uplift_pct_points = 100 × (w1/n1 − w2/n2), exact, one decimal, from the counts of
    fast (n1, w1) and slow (n2, w2) leads; NULL hours count as slow. ci_half_width_pts
    is the normal-approximation half-width ``z × sqrt(p1(1−p1)/n1 + p2(1−p2)/n2)`` in
    percentage points (unrounded); both are NULL when either group is empty.
    """
    fast = F.coalesce(F.col("response_hours") <= threshold, F.lit(False))
    won = F.col("converted") == F.lit("Yes")
    grouped = leads.groupBy("lead_source").agg(
        flag_sum(fast).alias("fast_leads"),
        flag_sum(fast & won).alias("fast_converted"),
        flag_sum(~fast).alias("slow_leads"),
        flag_sum(~fast & won).alias("slow_converted"),
    )
    n1, w1, n2, w2 = (F.col(c) for c in ("fast_leads", "fast_converted", "slow_leads", "slow_converted"))
    p1 = w1.cast("double") / F.nullif(n1, F.lit(0))
    p2 = w2.cast("double") / F.nullif(n2, F.lit(0))
    variance = p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2
    return grouped.select(
        "lead_source", "fast_leads", "fast_converted", "slow_leads", "slow_converted",
        F.when((n1 > 0) & (n2 > 0), exact_ratio(exact_product(w1, n2) - exact_product(w2, n1), exact_product(n1, n2), 1, 100)).alias("uplift_pct_points"),
        (F.lit(100 * z) * F.sqrt(variance)).alias("ci_half_width_pts"),
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

CONVERSION_BY_RESPONSE_BUCKET_SQL = _q.with_clean_leads(f"""
SELECT response_bucket, count(*) AS total_leads, {_q.WON_SUM} AS converted,
       {_q.RATE} AS conversion_rate_pct, {_q.HOURS} AS avg_response_hours
FROM clean_leads GROUP BY response_bucket""")

FAST_VS_SLOW_CONVERSION_SQL = _q.with_clean_leads(f"""
SELECT CASE WHEN response_hours <= 1 THEN 'Within 1 Hour' ELSE 'After 1 Hour' END AS response_speed,
       count(*) AS total_leads, {_q.WON_SUM} AS converted, {_q.RATE} AS conversion_rate_pct
FROM clean_leads GROUP BY 1""")

RESPONSE_BY_OUTCOME_SQL = _q.with_clean_leads(f"""
SELECT converted, {_q.HOURS} AS avg_response_hours,
       min(response_hours) AS min_response_hours, max(response_hours) AS max_response_hours
FROM clean_leads GROUP BY converted""")

RESPONSE_BY_SOURCE_SQL = _q.with_clean_leads(f"""
SELECT lead_source, {_q.HOURS} AS avg_response_hours, min(response_hours) AS fastest_response,
       max(response_hours) AS slowest_response,
       CAST(sum(CASE WHEN response_hours <= 1 THEN 1 ELSE 0 END) AS BIGINT) AS responded_within_1hr,
       {_q.ratio('sum(CASE WHEN response_hours <= 1 THEN 1 ELSE 0 END)', 'count(*)', 1, 100)} AS pct_within_1hr
FROM clean_leads GROUP BY lead_source""")

CONVERSION_BY_SOURCE_AND_BUCKET_SQL = _q.with_clean_leads(f"""
SELECT lead_source, response_bucket, count(*) AS total_leads, {_q.WON_SUM} AS converted,
       {_q.RATE} AS conversion_rate_pct
FROM clean_leads GROUP BY lead_source, response_bucket""")

SLA_BREACHES_BY_MONTH_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, lead_source, count(*) AS leads,
       CAST(sum(CASE WHEN response_hours > 1 THEN 1 ELSE 0 END) AS BIGINT) AS breaches,
       CAST(sum(CASE WHEN response_hours IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_response,
       {_q.ratio('sum(CASE WHEN response_hours > 1 THEN 1 ELSE 0 END)', 'count(response_hours)', 1, 100)} AS breach_pct
FROM clean_leads WHERE date_created IS NOT NULL GROUP BY 1, 2, 3""")

RESPONSE_SPEED_UPLIFT_SQL = _q.with_clean_leads(f"""
SELECT lead_source, fast_leads, fast_converted, slow_leads, slow_converted,
       CASE WHEN fast_leads > 0 AND slow_leads > 0 THEN
         {_q.ratio('fast_converted * slow_leads - slow_converted * fast_leads', 'fast_leads * slow_leads', 1, 100)}
       END AS uplift_pct_points,
       196.0 * sqrt(p1 * (1 - p1) / fast_leads + p2 * (1 - p2) / slow_leads) AS ci_half_width_pts
FROM (SELECT *, CAST(fast_converted AS DOUBLE) / NULLIF(fast_leads, 0) AS p1,
             CAST(slow_converted AS DOUBLE) / NULLIF(slow_leads, 0) AS p2
      FROM (SELECT lead_source,
                   CAST(sum(CASE WHEN response_hours <= 1 THEN 1 ELSE 0 END) AS BIGINT) AS fast_leads,
                   CAST(sum(CASE WHEN response_hours <= 1 AND converted = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS fast_converted,
                   CAST(sum(CASE WHEN response_hours <= 1 THEN 0 ELSE 1 END) AS BIGINT) AS slow_leads,
                   CAST(sum(CASE WHEN coalesce(response_hours <= 1, false) = false AND converted = 'Yes' THEN 1 ELSE 0 END)
                        AS BIGINT) AS slow_converted
            FROM clean_leads GROUP BY lead_source))""")
