"""Leads over time: their versions, where they stood each month, and who answered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import sqltext as _q
from leadflow.functions.labels import canonical_stage
from leadflow.functions.measures import exact_ratio, won_count
from leadflow.operators.cleaning import median_hours
from leadflow.operators.funnel import first_entry_col, lead_stage_profile
from leadflow.schema import FUNNEL_STAGES, RAW_COLUMNS

_STATE = [c for c in RAW_COLUMNS if c not in ("lead_id", "exported_at")]


def lead_version_history(raw: DataFrame) -> DataFrame:
    """Every state of every lead, with the period in which it was current.

    Neighbouring snapshots that differ only in their export time are one version;
    ``valid_to`` is NULL for the current one. Repeated exports collapse on each task
    before the lead's snapshots are brought together.
    """
    snapshots = raw.select(*RAW_COLUMNS).dropDuplicates(["lead_id", "exported_at"])
    in_time = Window.partitionBy("lead_id").orderBy("exported_at")
    state = F.struct(*_STATE)
    versions = (
        snapshots.withColumn("changed", (~state.eqNullSafe(F.lag(state).over(in_time))).cast("int"))
        .withColumn("version", F.sum("changed").over(in_time).cast("int"))
        .groupBy("lead_id", "version")
        .agg(*[F.first(c).alias(c) for c in _STATE], F.min("exported_at").alias("valid_from"), F.count("*").alias("snapshots"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("lead_id").orderBy("version"))
    return versions.select("lead_id", "version", *_STATE, "valid_from", following.alias("valid_to"), "snapshots")


def stage_standing_by_month(history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Leads at each stage on the last day of every month, from the first entry to the latest.

    A lead stands at the furthest stage it has entered by then. It enters that count once
    and leaves it once, so each lead is reduced to a few changes, which are summed up over
    the months.
    """
    profile = lead_stage_profile(history.where("lead_id IS NOT NULL"), stages)
    month = {k: F.trunc(first_entry_col(k), "month") for k in range(1, len(stages) + 1)}
    changes = []
    for k, entered in month.items():
        passed = F.array_min(F.array(*[month[j] for j in month if j > k], F.lit(None).cast("date")))
        stands = passed.isNull() | (entered < passed)
        for when, change in ((entered, 1), (passed, -1)):
            changes.append(
                F.struct(
                    F.lit(k).cast("tinyint").alias("stage_order"),
                    F.when(entered.isNotNull() & stands, when).alias("month"),
                    F.lit(change).alias("change"),
                )
            )
    moved = (
        profile.select(F.explode(F.array(*changes)).alias("c"))
        .select("c.*")
        .where("month IS NOT NULL")
        .groupBy("stage_order", "month")
        .agg(F.sum("change").alias("change"))
    )
    span = history.agg(F.trunc(F.min("entry_date"), "month").alias("first"), F.trunc(F.max("entry_date"), "month").alias("last"))
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    grid = months.withColumn("stage_order", F.explode(F.array(*[F.lit(k).cast("tinyint") for k in month])))
    leads = F.sum("change").over(Window.partitionBy("stage_order").orderBy("month"))
    return (
        grid.join(moved, ["stage_order", "month"], "left")
        .withColumn("leads", leads)
        .where("leads > 0")
        .select(F.last_day("month").alias("month_end"), "stage_order", canonical_stage("stage_order").alias("stage"), "leads")
    )


def lead_owner_response_ranking(leads: DataFrame, owners: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales reps by the median response time of the leads they own now, fastest first.

    The latest assignment of a lead decides; released leads belong to nobody. Reps are
    ranked through the distinct medians, of which there are few however many reps there are.
    """
    latest = F.max_by("rep_id", F.struct("assigned_at", "assignment_id"))
    owned = owners.groupBy("lead_id").agg(latest.alias("rep_id")).where("rep_id IS NOT NULL")
    n = F.count(F.lit(1))
    per_rep = (
        leads.select("lead_id", "response_hours", "converted")
        .join(owned, "lead_id")
        .groupBy("rep_id")
        .agg(
            n.alias("leads"),
            median_hours(F.col("response_hours")).alias("median_response_hours"),
            exact_ratio(won_count(), n, 1, 100).alias("conversion_rate_pct"),
        )
    )
    faster = F.sum("reps").over(Window.orderBy("median_response_hours").rowsBetween(Window.unboundedPreceding, -1))
    ranks = (
        per_rep.where("median_response_hours IS NOT NULL")
        .groupBy("median_response_hours")
        .agg(n.alias("reps"))
        .select("median_response_hours", (F.coalesce(faster, F.lit(0)) + 1).alias("response_rank"))
    )
    return (
        per_rep.join(ranks, "median_response_hours", "left")
        .join(reps.select("rep_id", "rep_name"), "rep_id", "left")
        .select("rep_id", "rep_name", "leads", "median_response_hours", "conversion_rate_pct", "response_rank")
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

_ROW = f"row({', '.join(_STATE)})"

LEAD_VERSION_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, {_ROW} IS DISTINCT FROM lag({_ROW}) OVER (PARTITION BY lead_id ORDER BY exported_at) AS changed
  FROM (SELECT DISTINCT * FROM raw_leads)
),
numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY lead_id ORDER BY exported_at) AS INTEGER) AS version
  FROM marked
),
versions AS (
  SELECT lead_id, version, {', '.join(_STATE)}, min(exported_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY ALL
)
SELECT lead_id, version, {', '.join(_STATE)}, valid_from,
       lead(valid_from) OVER (PARTITION BY lead_id ORDER BY version) AS valid_to, snapshots
FROM versions"""

STAGE_STANDING_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(entry_date)), date_trunc('month', max(entry_date)),
                                              INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM stage_history
),
standing AS (
  SELECT month_end, lead_id, max(stage_order) AS stage_order
  FROM months JOIN stage_history ON entry_date <= month_end
  WHERE lead_id IS NOT NULL GROUP BY month_end, lead_id
)
SELECT month_end, stage_order, {_q.stage_name('stage_order')} AS stage, count(*) AS leads
FROM standing GROUP BY month_end, stage_order"""

LEAD_OWNER_RESPONSE_RANKING_SQL = _q.with_clean_leads(
    """
SELECT p.rep_id, r.rep_name, p.leads, p.median_response_hours, p.conversion_rate_pct,
       CASE WHEN p.median_response_hours IS NOT NULL
            THEN 1 + (SELECT count(*) FROM _per_rep o WHERE o.median_response_hours < p.median_response_hours) END AS response_rank
FROM _per_rep p LEFT JOIN sales_reps r ON r.rep_id = p.rep_id""",
    """
_owner AS (
  SELECT lead_id, rep_id FROM lead_owners
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY assigned_at DESC, assignment_id DESC) = 1
)""",
    f"""
_per_rep AS (
  SELECT rep_id, count(*) AS leads,
         CAST(CAST(round(median(CAST(response_hours * 10 AS BIGINT))) AS DECIMAL(9,0)) / 10 AS DECIMAL(6,1)) AS median_response_hours,
         {_q.RATE} AS conversion_rate_pct
  FROM clean_leads JOIN _owner USING (lead_id) WHERE rep_id IS NOT NULL GROUP BY rep_id
)""",
)
