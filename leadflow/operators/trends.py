"""Lead volume, conversion and revenue over creation months and quarters.

Every period key includes the year, so data spanning several years never merges
the same month of different years. Look-backs (previous month, same month last
year) are windows over the grouped periods, which number a few per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.labels import quarter_label
from leadflow.functions.measures import exact_ratio, mean_hours, revenue0, won_count
from leadflow.functions import sqltext as _q


def _n():
    return F.count(F.lit(1))


def _year():
    return F.year("date_created").alias("year")


def monthly_trend(leads: DataFrame) -> DataFrame:
    """Per creation month: leads, conversions, rate, revenue (NULL as 0) and mean hours."""
    return (
        leads.groupBy(_year(), "month_num", F.col("month").alias("month_label"))
        .agg(
            _n().alias("total_leads"),
            won_count().alias("conversions"),
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
            revenue0().alias("monthly_revenue"),
            mean_hours().alias("avg_response_hours"),
        )
        .orderBy("year", "month_num")
    )


def quarterly_trend(leads: DataFrame, by_year: bool = True) -> DataFrame:
    """Per creation quarter: leads, conversions, rate and revenue (NULL as 0).

    ``by_year=False`` merges the same quarter of every year (no year column).
    """
    keys = ([_year()] if by_year else []) + [quarter_label("month_num").alias("quarter")]
    return (
        leads.groupBy(*keys)
        .agg(
            _n().alias("total_leads"),
            won_count().alias("conversions"),
            exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
            revenue0().alias("quarterly_revenue"),
        )
        .orderBy(*(["year"] if by_year else []), "quarter")
    )


def month_over_month(leads: DataFrame) -> DataFrame:
    """Change and growth against the previous month present (gaps are not filled)."""
    monthly = (
        leads.where(F.col("date_created").isNotNull())
        .groupBy(_year(), "month_num", "month")
        .agg(_n().alias("leads"))
    )
    prev = F.lag("leads").over(Window.orderBy("year", "month_num"))
    return (
        monthly.withColumn("prev_month_leads", prev)
        .withColumn("mom_change", F.col("leads") - F.col("prev_month_leads"))
        .withColumn("mom_growth_pct", exact_ratio("mom_change", "prev_month_leads", 1, 100))
        .orderBy("year", "month_num")
    )


def source_mix_by_month(leads: DataFrame) -> DataFrame:
    """Leads per creation month and source."""
    return (
        leads.groupBy(_year(), "month_num", "month", "lead_source")
        .agg(_n().alias("leads"))
        .orderBy("year", "month_num", F.col("leads").desc(), F.col("lead_source").asc_nulls_first())
    )


def year_over_year_monthly(leads: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier."""
    monthly = (
        leads.where(F.col("date_created").isNotNull())
        .groupBy(_year(), "month_num")
        .agg(_n().alias("leads"), won_count().alias("conversions"))
    )
    w = Window.partitionBy("month_num").orderBy("year")
    is_prev_year = F.lag("year").over(w) == F.col("year") - 1
    return (
        monthly.withColumn("prev_year_leads", F.when(is_prev_year, F.lag("leads").over(w)))
        .withColumn("prev_year_conversions", F.when(is_prev_year, F.lag("conversions").over(w)))
        .withColumn(
            "yoy_growth_pct",
            exact_ratio(F.col("leads") - F.col("prev_year_leads"), "prev_year_leads", 1, 100),
        )
        .select(
            "year", "month_num", "leads", "conversions",
            "prev_year_leads", "prev_year_conversions", "yoy_growth_pct",
        )
    )


def monthly_source_conversion(leads: DataFrame) -> DataFrame:
    """Per creation month and source: conversion rate and revenue (NULL as 0)."""
    return leads.groupBy(_year(), "month_num", "lead_source").agg(
        _n().alias("leads"),
        won_count().alias("converted"),
        exact_ratio(won_count(), _n(), 1, 100).alias("conversion_rate_pct"),
        revenue0().alias("revenue"),
    )


def quarterly_revenue_by_source(leads: DataFrame) -> DataFrame:
    """Per quarter and source: conversions, revenue and share of the quarter's revenue."""
    grouped = (
        leads.where(F.col("date_created").isNotNull())
        .groupBy(_year(), quarter_label("month_num").alias("quarter"), "lead_source")
        .agg(won_count().alias("conversions"), revenue0().alias("revenue"))
    )
    quarter_total = F.sum("revenue").over(Window.partitionBy("year", "quarter"))
    return grouped.withColumn("revenue_share_pct", exact_ratio("revenue", quarter_total, 1, 100))


def monthly_conversion_drivers(leads: DataFrame) -> DataFrame:
    """Each creation month's conversion rate beside the rate that its mix of leads would give.

    A segment is a source with a response band. The expected rate gives every lead of the
    month its segment's rate over all months: expected minus company rate is what the mix
    explains, own minus expected rate what it doesn't. Leads without a creation date are
    left out. After one aggregation, all work is on one row per month and segment.
    """
    def rate(won, n):
        return 100 * won / n

    segment = Window.partitionBy("lead_source", "response_bucket")
    groups = (
        leads.where(F.col("date_created").isNotNull())
        .groupBy(_year(), "month_num", "lead_source", "response_bucket")
        .agg(_n().alias("n"), won_count().alias("won"))
        .withColumn("usual", F.sum("won").over(segment) / F.sum("n").over(segment))
    )
    months = groups.groupBy("year", "month_num").agg(
        F.sum("n").alias("leads"), F.sum("won").alias("won"), F.sum(F.col("n") * F.col("usual")).alias("expected")
    )
    everything = Window.partitionBy()  # one row per month
    return months.select(
        "year", "month_num", "leads",
        rate(F.col("won"), F.col("leads")).alias("conversion_rate_pct"),
        rate(F.col("expected"), F.col("leads")).alias("expected_rate_pct"),
        rate(F.sum("won").over(everything), F.sum("leads").over(everything)).alias("company_rate_pct"),
    )


def monthly_trend_revisions(raw: DataFrame) -> DataFrame:
    """Each creation month's leads, conversions and revenue as reported at every later month end.

    A report knows each lead's latest snapshot by then. Snapshots are first reduced to one
    per lead and export month; each adds to its creation month's figures and takes them
    back when a newer one replaces it, so leads are never multiplied by reports.
    """
    measures = ("leads", "won", "revenue")
    exported = F.trunc(F.col("exported_at").cast("date"), "month")
    known = (
        raw.where("exported_at IS NOT NULL")
        .groupBy("lead_id", exported.alias("at"))
        .agg(F.max_by(F.struct("date_created", "converted", "deal_value"), "exported_at").alias("s"))
        .withColumn("until", F.lead("at").over(Window.partitionBy("lead_id").orderBy("at")))
        .where("s.date_created IS NOT NULL")
    )
    won = F.coalesce(F.col("s.converted") == "Yes", F.lit(False)).cast("int")
    value = F.when(F.col("s.deal_value") > 0, F.col("s.deal_value")).otherwise(0).cast("decimal(12,0)")
    sides = [F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign")) for at, sign in (("at", 1), ("until", -1))]
    changes = (
        known.select(F.trunc("s.date_created", "month").alias("month"), won.alias("won"), value.alias("revenue"), F.explode(F.array(*sides)).alias("c"))
        .where("c.at IS NOT NULL")
        .groupBy("month", "c.at")
        .agg(F.sum("c.sign").alias("leads"), *[F.sum(F.when(F.col("c.sign") > 0, F.col(m)).otherwise(-F.col(m))).alias(m) for m in measures[1:]])
    )
    in_time = Window.partitionBy("month").orderBy("at")
    last = raw.agg(F.trunc(F.max("exported_at").cast("date"), "month").alias("last"))  # one row
    figures = changes.select("month", "at", F.lead("at").over(in_time).alias("until"), *[F.sum(m).over(in_time).alias(m) for m in measures]).where("leads > 0")
    reports = figures.join(F.broadcast(last)).withColumn(
        "report", F.explode(F.expr("sequence(at, coalesce(add_months(until, -1), last), INTERVAL 1 MONTH)"))
    )
    by_report = Window.partitionBy("month").orderBy("report")
    follows = F.lag("report").over(by_report) == F.add_months("report", -1)
    return reports.select(
        F.last_day("report").alias("report_date"),
        F.year("month").alias("year"),
        F.month("month").cast("tinyint").alias("month_num"),
        F.col("leads").alias("total_leads"),
        F.col("won").alias("conversions"),
        exact_ratio("won", "leads", 1, 100).alias("conversion_rate_pct"),
        F.col("revenue").cast("decimal(22,0)").alias("monthly_revenue"),
        F.when(follows, F.col("revenue") - F.lag("revenue").over(by_report)).cast("decimal(22,0)").alias("revenue_change"),
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

MONTHLY_TREND_REVISIONS_SQL = f"""
WITH reports AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(exported_at)), date_trunc('month', max(exported_at)),
                                              INTERVAL 1 MONTH)) AS DATE)) AS report_date
  FROM raw_leads
),
known AS (
  SELECT * FROM reports JOIN raw_leads ON CAST(exported_at AS DATE) <= report_date
  QUALIFY row_number() OVER (PARTITION BY report_date, lead_id ORDER BY exported_at DESC) = 1
),
figures AS (
  SELECT report_date, {_q.YEAR} AS year, CAST(month(date_created) AS TINYINT) AS month_num, count(*) AS total_leads,
         {_q.WON_SUM} AS conversions, {_q.RATE} AS conversion_rate_pct,
         CAST(sum(CASE WHEN deal_value > 0 THEN deal_value ELSE 0 END) AS DECIMAL(22,0)) AS monthly_revenue
  FROM known WHERE date_created IS NOT NULL GROUP BY 1, 2, 3
)
SELECT f.*, f.monthly_revenue - p.monthly_revenue AS revenue_change
FROM figures f LEFT JOIN figures p
  ON p.year = f.year AND p.month_num = f.month_num AND p.report_date = last_day(CAST(f.report_date - INTERVAL 1 MONTH AS DATE))"""

MONTHLY_CONVERSION_DRIVERS_SQL = _q.with_clean_leads(
    """
SELECT year, month_num, count(*) AS leads, 100 * avg(won) AS conversion_rate_pct, 100 * avg(usual) AS expected_rate_pct,
       any_value(company) AS company_rate_pct
FROM _rated GROUP BY year, month_num""",
    f"""
_rated AS (
  SELECT {_q.YEAR} AS year, month_num, {_q.WON} AS won, avg({_q.WON}) OVER (PARTITION BY lead_source, response_bucket) AS usual,
         100 * avg({_q.WON}) OVER () AS company
  FROM clean_leads WHERE date_created IS NOT NULL
)""",
)

MONTHLY_TREND_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, month AS month_label, count(*) AS total_leads,
       {_q.WON_SUM} AS conversions, {_q.RATE} AS conversion_rate_pct, {_q.REV0} AS monthly_revenue,
       {_q.HOURS} AS avg_response_hours
FROM clean_leads GROUP BY 1, 2, 3""")

QUARTERLY_TREND_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, {_q.QUARTER} AS quarter, count(*) AS total_leads,
       {_q.WON_SUM} AS conversions, {_q.RATE} AS conversion_rate_pct, {_q.REV0} AS quarterly_revenue
FROM clean_leads GROUP BY 1, 2""")

MONTH_OVER_MONTH_SQL = _q.with_clean_leads(f"""
SELECT year, month_num, month, leads, prev_month_leads, leads - prev_month_leads AS mom_change,
       {_q.ratio('leads - prev_month_leads', 'prev_month_leads', 1, 100)} AS mom_growth_pct
FROM (SELECT *, lag(leads) OVER (ORDER BY year, month_num) AS prev_month_leads
      FROM (SELECT {_q.YEAR} AS year, month_num, month, count(*) AS leads
            FROM clean_leads WHERE date_created IS NOT NULL GROUP BY 1, 2, 3))""")

SOURCE_MIX_BY_MONTH_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, month, lead_source, count(*) AS leads
FROM clean_leads GROUP BY 1, 2, 3, 4""")

YEAR_OVER_YEAR_MONTHLY_SQL = _q.with_clean_leads(f"""
SELECT a.year, a.month_num, a.leads, a.conversions, b.leads AS prev_year_leads,
       b.conversions AS prev_year_conversions,
       {_q.ratio('a.leads - b.leads', 'b.leads', 1, 100)} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month_num = a.month_num""",
f"""m AS (SELECT {_q.YEAR} AS year, month_num, count(*) AS leads, {_q.WON_SUM} AS conversions
        FROM clean_leads WHERE date_created IS NOT NULL GROUP BY 1, 2)""")

MONTHLY_SOURCE_CONVERSION_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, lead_source, count(*) AS leads, {_q.WON_SUM} AS converted,
       {_q.RATE} AS conversion_rate_pct, {_q.REV0} AS revenue
FROM clean_leads GROUP BY 1, 2, 3""")

QUARTERLY_REVENUE_BY_SOURCE_SQL = _q.with_clean_leads(f"""
SELECT year, quarter, lead_source, conversions, CAST(revenue AS DECIMAL(22,0)) AS revenue,
       {_q.ratio('revenue', 'sum(revenue) OVER (PARTITION BY year, quarter)', 1, 100)} AS revenue_share_pct
FROM (SELECT {_q.YEAR} AS year, {_q.QUARTER} AS quarter, lead_source, {_q.WON_SUM} AS conversions,
             sum(coalesce(deal_value, 0)) AS revenue
      FROM clean_leads WHERE date_created IS NOT NULL GROUP BY 1, 2, 3)""")
