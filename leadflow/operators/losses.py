"""Why leads drop out of the funnel, and how many each sales rep still has to work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import sqltext as _q
from leadflow.functions.labels import canonical_stage, title_case
from leadflow.functions.measures import exact_ratio
from leadflow.operators.funnel import lead_stage_profile
from leadflow.schema import FUNNEL_STAGES


def loss_reasons_by_stage(leads: DataFrame, history: DataFrame, losses: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Lost leads per source, furthest stage and reason, with the reason's share of that source and stage.

    A lead is lost if it never reached the last stage and was marked lost on or after its
    latest stage entry; one that went on later was taken up again. The latest mark gives
    the reason. History and losses are reduced to one row per lead before any join.
    """
    latest = losses.groupBy("lead_id").agg(
        F.max("lost_on").alias("lost_on"), F.max_by("reason", F.struct("lost_on", "loss_id")).alias("reason")
    )
    last = F.lit(len(stages)).cast("tinyint")
    lost = (
        lead_stage_profile(history, stages)
        .where(~F.array_contains("stage_set", last))
        .select("lead_id", F.col("max_stage_order").alias("stage_order"), "last_entry_date")
        .join(latest, "lead_id")
        .where(F.col("lost_on") >= F.col("last_entry_date"))
        .join(leads.select("lead_id", "lead_source"), "lead_id")
        .groupBy("lead_source", "stage_order", F.nullif(title_case("reason"), F.lit("")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    total = F.sum("leads").over(Window.partitionBy("lead_source", "stage_order"))
    return lost.withColumn("total", total).select(
        "lead_source", "stage_order", canonical_stage("stage_order", stages).alias("stage"), "reason", "leads",
        exact_ratio("leads", "total", 1, 100).alias("share_pct"),
    )


def rep_workload_by_month(history: DataFrame, losses: DataFrame, owners: DataFrame, reps: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Open leads that each sales rep carried at every month end, and how many of them were new.

    A lead is open from its first stage entry until it closes or is marked lost, and open
    again if its history goes on after that. Entries, losses and assignments are first
    reduced to one row per lead and month with events. From these, each lead adds 1 to its
    owner's count in some months and takes it back in others, so leads are never
    multiplied by months.
    """
    def month(day):
        return F.trunc(F.col(day).cast("date"), "month").alias("month")

    entered = history.select("lead_id", month("entry_date"), "entry_date", (F.col("stage_order") == len(stages)).alias("closed"))
    lost = losses.select("lead_id", month("lost_on"), "lost_on")
    owned = owners.select("lead_id", month("assigned_at"), F.struct("assigned_at", "assignment_id", "rep_id").alias("owner"))
    span = history.agg(F.trunc(F.min("entry_date"), "month").alias("first"), F.trunc(F.max("entry_date"), "month").alias("last"))
    events = (
        entered.unionByName(lost, allowMissingColumns=True)
        .unionByName(owned, allowMissingColumns=True)
        .where("lead_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("lead_id", "month")
        .agg(*[F.max(c).alias(c) for c in ("entry_date", "closed", "lost_on", "owner")], F.min("entry_date").alias("first_entry"))
        .join(F.broadcast(span), F.col("month") <= F.col("last"))  # one row
    )
    so_far = Window.partitionBy("lead_id").orderBy("month")
    latest = {c: F.max(c).over(so_far) for c in ("entry_date", "closed", "lost_on", "owner")}
    is_open = latest["entry_date"].isNotNull() & ~F.coalesce(latest["closed"], F.lit(False)) & ~F.coalesce(latest["lost_on"] >= latest["entry_date"], F.lit(False))
    is_new = F.trunc(F.min("first_entry").over(so_far), "month") == F.col("month")
    states = events.select(
        # Leads enter the counts with their first entry, so no open state begins before the first month.
        "month", "last", F.lead("month").over(so_far).alias("until"), latest["owner"]["rep_id"].alias("rep_id"), is_open.alias("open"), is_new.alias("new")
    ).where("open")
    begins = F.struct("month", F.lit(1).alias("change"), F.col("new").cast("int").alias("new"))
    ends = F.struct(F.col("until").alias("month"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    changes = (
        states.select("rep_id", "last", F.explode(F.array(begins, ends)).alias("c"))
        .where("c.month IS NOT NULL")
        .groupBy("rep_id", "last", "c.month")
        .agg(F.sum("c.change").alias("change"), F.sum("c.new").alias("new_leads"))
    )
    by_rep = Window.partitionBy("rep_id").orderBy("month")
    held = changes.select(
        "rep_id", "month", "new_leads", F.sum("change").over(by_rep).alias("open_leads"),
        F.coalesce(F.add_months(F.lead("month").over(by_rep), -1), F.col("last")).alias("through"),
    ).where("open_leads > 0")
    names = reps.groupBy("rep_id").agg(F.max("rep_name").alias("rep_name"))
    return (
        held.withColumn("at", F.explode(F.expr("sequence(month, through, INTERVAL 1 MONTH)")))
        .join(names, "rep_id", "left")
        .select(
            F.last_day("at").alias("month_end"), "rep_id", "rep_name", "open_leads",
            F.when(F.col("at") == F.col("month"), F.col("new_leads")).otherwise(0).alias("new_leads"),
        )
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

LOSS_REASONS_BY_STAGE_SQL = _q.with_clean_leads(
    f"""
SELECT lead_source, stage_order, {_q.stage_name('stage_order')} AS stage, reason, count(*) AS leads,
       {_q.ratio('count(*)', 'sum(count(*)) OVER (PARTITION BY lead_source, stage_order)', 1, 100)} AS share_pct
FROM (SELECT lead_source, stage_order, nullif({_q.title_case('reason')}, '') AS reason
      FROM clean_leads JOIN _reached USING (lead_id) JOIN _lost USING (lead_id)
      WHERE stage_order < 5 AND lost_on >= entry_date)
GROUP BY lead_source, stage_order, reason""",
    "_reached AS (SELECT lead_id, max(stage_order) AS stage_order, max(entry_date) AS entry_date FROM stage_history GROUP BY lead_id)",
    """
_lost AS (
  SELECT lead_id, lost_on, reason FROM lead_losses
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY lost_on DESC, loss_id DESC) = 1
)""",
)

REP_WORKLOAD_BY_MONTH_SQL = """
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(entry_date)), date_trunc('month', max(entry_date)),
                                              INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM stage_history
),
reached AS (
  SELECT month_end, lead_id, min(entry_date) AS first_entry, max(entry_date) AS last_entry
  FROM months JOIN stage_history ON entry_date <= month_end
  GROUP BY month_end, lead_id HAVING max(stage_order) < 5
),
lost AS (
  SELECT month_end, lead_id, max(lost_on) AS lost_on FROM months JOIN lead_losses ON lost_on <= month_end GROUP BY month_end, lead_id
),
owner AS (
  SELECT month_end, lead_id, rep_id FROM months JOIN lead_owners ON CAST(assigned_at AS DATE) <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, lead_id ORDER BY assigned_at DESC, assignment_id DESC) = 1
),
names AS (SELECT rep_id, max(rep_name) AS rep_name FROM sales_reps GROUP BY rep_id)
SELECT month_end, rep_id, rep_name, count(*) AS open_leads,
       count(*) FILTER (date_trunc('month', first_entry) = date_trunc('month', month_end)) AS new_leads
FROM reached LEFT JOIN lost USING (month_end, lead_id) LEFT JOIN owner USING (month_end, lead_id) LEFT JOIN names USING (rep_id)
WHERE lead_id IS NOT NULL AND (lost_on IS NULL OR lost_on < last_entry)
GROUP BY month_end, rep_id, rep_name"""
