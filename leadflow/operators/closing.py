"""How fast leads close, and what the open ones should bring.

Leads that are still open say that closing takes at least as long as they have waited.
The curve therefore counts them as being at risk up to that time (the Kaplan-Meier
estimate) instead of leaving them out. Leads are reduced to one row per source and
number of days first, so the windows run over few rows however many leads there are.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import sqltext as _q
from leadflow.operators.funnel import first_entry_col, lead_stage_profile
from leadflow.schema import FUNNEL_STAGES
from leadflow.session import checkpoint_root

HORIZON_DAYS = 90


def _lead_dates(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Per lead with a stage-1 entry: source, first stage-1 entry (``start``) and first closing entry (``close``)."""
    start, close = F.col(first_entry_col(1)), F.col(first_entry_col(len(FUNNEL_STAGES)))
    entered = lead_stage_profile(history).where(start.isNotNull()).select("lead_id", start.alias("start"), close.alias("close"))
    return leads.select("lead_id", "lead_source").join(entered, "lead_id").drop("lead_id")


def _days_waited(closed: Column, until: Column) -> Column:
    """Days from the first stage to closing (at least 0), or to ``until`` for an open lead."""
    return F.when(closed, F.greatest(F.datediff("close", "start"), F.lit(0))).otherwise(F.datediff(until, "start"))


def _waiting_times(leads: DataFrame, history: DataFrame, until: Column) -> DataFrame:
    """Per source and days from the first stage to closing, or to ``until`` if open: leads, and those closed."""
    closed = F.col("close").isNotNull()
    return (
        _lead_dates(leads, history)
        .select("lead_source", _days_waited(closed, until).alias("days"), closed.cast("long").alias("closed"))
        .groupBy("lead_source", "days")
        .agg(F.count("*").alias("leads"), F.sum("closed").alias("closed"))
    )


def _curve(waiting: DataFrame, by: tuple[str, ...] = ("lead_source",)) -> DataFrame:
    group = Window.partitionBy(*by)
    at_risk = F.sum("leads").over(group.orderBy(F.desc("days")))
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(group.orderBy("days"))
    return (
        waiting.withColumn("at_risk", at_risk)
        .where("closed > 0")
        .select(*by, "days", "at_risk", "closed", (1 - still_open).alias("closed_share"))
    )


def _closing_chances(waiting: DataFrame, horizon: int, by: tuple[str, ...] = ("lead_source",)) -> DataFrame:
    """Per group and ``age`` of its open leads: their number, and the chance that one closes within ``horizon`` days.

    ``waiting`` is read twice, so it should be stored.
    """
    still_open = waiting.select(*by, F.col("days").alias("age"), (F.col("leads") - F.col("closed")).alias("open")).where("open > 0")
    # The curve is read at every age and at the age after the horizon: the last point up to there counts.
    asked = still_open.withColumn("days", F.explode(F.array("age", F.col("age") + horizon)))
    points = _curve(waiting, by).select(*by, "days", "closed_share").unionByName(asked, allowMissingColumns=True)
    share = F.last("closed_share", ignorenulls=True).over(Window.partitionBy(*by).orderBy("days"))
    now, then = F.min("share"), F.max("share")
    return (
        points.withColumn("share", F.coalesce(share, F.lit(0.0)))
        .where("age IS NOT NULL")
        .groupBy(*by, "age", "open")
        .agg(((then - now) / (1 - now)).alias("chance"))
    )


def _expected(chances: DataFrame, by: tuple[str, ...] = ("lead_source",)) -> DataFrame:
    return chances.groupBy(*by).agg(
        F.sum("open").alias("open_leads"), F.sum(F.col("open") * F.col("chance")).alias("expected_closings")
    )


def time_to_close_curve(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Per source and number of days: the share of leads that close within that time.

    A lead waits from its first stage-1 entry to its first closing entry (at least 0 days)
    or, while it is open, to the latest entry of the whole history. ``at_risk`` counts the
    leads that waited at least so long, ``closed`` those that closed on that very day.
    """
    return _curve(_waiting_times(leads, history, history.agg(F.max("entry_date")).scalar()))


def closing_forecast(
    leads: DataFrame, history: DataFrame, as_of: datetime.date | None = None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Per source: open leads, how many of them should close within ``horizon`` days, and their revenue.

    Only history up to ``as_of`` (by default the latest creation date) is used. The chance
    of an open lead comes from the closing curve of its source, given how long it has
    waited. The expected revenue takes the mean value of the source's won deals and is
    NULL without one.
    """
    checkpoint_root(leads.sparkSession)
    today = leads.agg(F.max("date_created")).scalar() if as_of is None else F.lit(as_of)
    waiting = _waiting_times(leads, history.where(F.col("entry_date") <= today), today).checkpoint()
    expected = _expected(_closing_chances(waiting, horizon))
    won = leads.where("converted = 'Yes'").groupBy(F.col("lead_source").alias("won_source"))
    deals = won.agg(F.avg(F.col("deal_value").cast("double")).alias("mean_deal"))
    return expected.join(deals, F.col("lead_source").eqNullSafe(F.col("won_source")), "left").select(
        "lead_source", "open_leads", "expected_closings", (F.col("expected_closings") * F.col("mean_deal")).alias("expected_revenue")
    )


def closing_forecast_backtest(leads: DataFrame, history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per past month end and source: the closings that the forecast would have promised, and those that followed.

    Every month end from the first history entry on is tried whose horizon has passed by
    the last entry. Its forecast knows only what was entered by then. ``actual_closings``
    counts the leads open on that day that closed within ``horizon`` days after it.

    All month ends are worked out together. Leads are counted by source and dates before
    each count is repeated per month end, so the history is read once and the repeated
    rows depend on the number of days, not of leads.
    """
    checkpoint_root(leads.sparkSession)
    by = ("as_of", "lead_source")
    last = F.date_sub(history.agg(F.max("entry_date")).scalar(), horizon)
    dated = _lead_dates(leads, history).groupBy("lead_source", "start", "close").agg(F.count("*").alias("n"))
    begin = F.trunc("start", "month")
    months = F.sequence(begin, F.greatest(begin, F.trunc(last, "month")), F.expr("INTERVAL 1 MONTH"))
    cuts = dated.withColumn("month", F.explode(months)).withColumn("as_of", F.last_day("month")).where(
        (F.col("as_of") >= F.col("start")) & (F.col("as_of") <= last)
    )
    # A closing entry after the month end isn't known yet.
    closed = F.coalesce(F.col("close") <= F.col("as_of"), F.lit(False))
    soon = ~closed & (F.col("close") <= F.date_add("as_of", horizon))
    waiting = (
        cuts.withColumn("days", _days_waited(closed, F.col("as_of")))
        .groupBy(*by, "days")
        .agg(
            F.sum("n").alias("leads"),
            F.sum(F.when(closed, F.col("n")).otherwise(0)).alias("closed"),
            F.sum(F.when(soon, F.col("n")).otherwise(0)).alias("closed_soon"),
        )
        .checkpoint()
    )
    followed = waiting.groupBy(F.col("as_of").alias("_as_of"), F.col("lead_source").alias("_source")).agg(
        F.sum("closed_soon").alias("actual_closings")
    )
    same = (F.col("as_of") == F.col("_as_of")) & F.col("lead_source").eqNullSafe(F.col("_source"))
    expected = _expected(_closing_chances(waiting, horizon, by), by)
    return expected.join(followed, same).select(*by, "open_leads", "expected_closings", "actual_closings")


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

def _curve_ctes(history: str, until: str) -> str:
    return f"""
_entered AS (
  SELECT lead_id, min(CASE WHEN stage_order = 1 THEN entry_date END) AS start,
         min(CASE WHEN stage_order = 5 THEN entry_date END) AS close
  FROM {history} GROUP BY lead_id
),
_times AS (
  SELECT lead_source, close IS NOT NULL AS done,
         CAST(CASE WHEN close IS NULL THEN {until} - start ELSE greatest(close - start, 0) END AS INTEGER) AS days
  FROM clean_leads JOIN _entered USING (lead_id) WHERE start IS NOT NULL
),
_points AS (SELECT lead_source, days, count(*) AS closed FROM _times WHERE done GROUP BY ALL),
_risk AS (
  SELECT p.lead_source, p.days, count(*) AS at_risk, any_value(p.closed) AS closed
  FROM _points p JOIN _times t ON t.lead_source IS NOT DISTINCT FROM p.lead_source AND t.days >= p.days
  GROUP BY p.lead_source, p.days
),
_curve AS (
  SELECT *, 1 - product(1 - closed / at_risk) OVER (PARTITION BY lead_source ORDER BY days) AS closed_share FROM _risk
)"""


TIME_TO_CLOSE_CURVE_SQL = _q.with_clean_leads(
    "SELECT lead_source, days, at_risk, closed, closed_share FROM _curve",
    _curve_ctes("stage_history", "(SELECT max(entry_date) FROM stage_history)"),
)

_TODAY = "(SELECT max(date_created) FROM clean_leads)"


def _share_at(days: str) -> str:
    return f"""coalesce((SELECT max(closed_share) FROM _curve c
                WHERE c.lead_source IS NOT DISTINCT FROM t.lead_source AND c.days <= {days}), 0)"""


CLOSING_FORECAST_SQL = _q.with_clean_leads(
    """
SELECT lead_source, count(*) AS open_leads, sum((after - before) / (1 - before)) AS expected_closings,
       sum((after - before) / (1 - before)) * (
         SELECT avg(deal_value) FROM clean_leads w
         WHERE w.converted = 'Yes' AND w.lead_source IS NOT DISTINCT FROM _open.lead_source) AS expected_revenue
FROM _open GROUP BY lead_source""",
    f"_known AS (SELECT * FROM stage_history WHERE entry_date <= {_TODAY})",
    _curve_ctes("_known", _TODAY),
    f"_open AS (SELECT lead_source, {_share_at('t.days')} AS before, {_share_at('t.days + 90')} AS after FROM _times t WHERE NOT done)",
)


# Every month end's forecast is made from the history rows known on that day.
CLOSING_FORECAST_BACKTEST_SQL = _q.with_clean_leads(
    """
SELECT as_of, lead_source, count(*) AS open_leads, sum((after - before) / (1 - before)) AS expected_closings,
       count(*) FILTER (WHERE lead_id IN (
         SELECT lead_id FROM stage_history h
         WHERE stage_order = 5 AND h.entry_date > _open.as_of AND h.entry_date <= _open.as_of + 90)) AS actual_closings
FROM _open GROUP BY as_of, lead_source""",
    """
_span AS (SELECT min(entry_date) AS first, max(entry_date) AS last FROM stage_history),
_cuts AS (
  SELECT as_of FROM (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH)) AS DATE)) AS as_of, last
    FROM _span)
  WHERE as_of + 90 <= last
),
_entered AS (
  SELECT as_of, lead_id, min(CASE WHEN stage_order = 1 THEN entry_date END) AS start,
         min(CASE WHEN stage_order = 5 THEN entry_date END) AS close
  FROM stage_history JOIN _cuts ON entry_date <= as_of GROUP BY as_of, lead_id
),
_times AS (
  SELECT as_of, lead_id, lead_source, close IS NOT NULL AS done,
         CAST(CASE WHEN close IS NULL THEN as_of - start ELSE greatest(close - start, 0) END AS INTEGER) AS days
  FROM clean_leads JOIN _entered USING (lead_id) WHERE start IS NOT NULL
),
_days AS (SELECT as_of, lead_source, days, count(*) AS n, count(*) FILTER (WHERE done) AS closed FROM _times GROUP BY ALL),
_risk AS (SELECT *, sum(n) OVER (PARTITION BY as_of, lead_source ORDER BY days DESC) AS at_risk FROM _days),
_curve AS (
  SELECT as_of, lead_source, days, 1 - product(1 - closed / at_risk) OVER (PARTITION BY as_of, lead_source ORDER BY days) AS share
  FROM _risk
),
_ages AS (
  SELECT a.as_of, a.lead_source, a.days, max(c.share) FILTER (WHERE c.days <= a.days) AS before, max(c.share) AS after
  FROM _days a JOIN _curve c
    ON c.as_of = a.as_of AND c.lead_source IS NOT DISTINCT FROM a.lead_source AND c.days <= a.days + 90
  WHERE a.n > a.closed GROUP BY ALL
),
_open AS (
  SELECT t.as_of, t.lead_source, t.lead_id, before, after
  FROM _times t JOIN _ages a ON a.as_of = t.as_of AND a.lead_source IS NOT DISTINCT FROM t.lead_source AND a.days = t.days
  WHERE NOT done
)""",
)
