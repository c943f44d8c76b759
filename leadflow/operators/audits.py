"""Data-quality audits of the raw lead export and the stage history.

Audits read the inputs as given (before cleaning) unless they say otherwise, and
each returns its finding rows so that a report can count them and keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import funnel_position
from leadflow.operators.funnel import first_entry_col, lead_stage_profile
from leadflow.session import checkpoint_root
from leadflow.schema import (
    CONVERTED_VALUES,
    FUNNEL_STAGES,
    LEAD_COLUMNS,
    MAX_LEAD_ID,
    MAX_LEAD_SOURCE,
    MAX_STAGE,
    OUTLIER_HOURS,
    RAW_COLUMNS,
)
from leadflow.functions import sqltext as _q

def _n():
    return F.count(F.lit(1))


def duplicate_leads(raw: DataFrame) -> DataFrame:
    """Lead ids on two or more raw rows, with their total row count."""
    return raw.groupBy("lead_id").agg(_n().alias("duplicates")).where(F.col("duplicates") > 1)


def _null_counts(cols=RAW_COLUMNS) -> list[Column]:
    return [F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in cols]


def null_audit(raw: DataFrame, cols=RAW_COLUMNS) -> DataFrame:
    """One row: the NULL count of every column (NULLs on empty input)."""
    return raw.agg(*_null_counts(cols))


def category_values(raw: DataFrame, cols=("lead_source", "sales_stage", "converted")) -> DataFrame:
    """Every distinct stored value of the categorical columns, NULL included."""
    return (
        raw.select(*[F.col(c).cast("string") for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .distinct()
    )


def deal_value_consistency(raw: DataFrame) -> DataFrame:
    """Per stored outcome: rows, and rows with a positive deal value (NULL if all are NULL)."""
    return raw.groupBy("converted").agg(
        _n().alias("leads"), F.sum((F.col("deal_value") > 0).cast("long")).alias("has_deal_value")
    )


def response_outliers(raw: DataFrame, max_hours=OUTLIER_HOURS) -> DataFrame:
    """Distinct (lead, source, hours) with recorded hours strictly above the limit."""
    return (
        raw.where(F.col("response_hours") > max_hours)
        .select("lead_id", "lead_source", F.col("response_hours").alias("over_30_days_response"))
        .distinct()
    )


def date_range(raw: DataFrame) -> DataFrame:
    """First and last creation date."""
    return raw.agg(F.min("date_created").alias("earliest_lead"), F.max("date_created").alias("latest_lead"))


def _lead_ids(raw: DataFrame) -> DataFrame:
    return raw.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()


# Orphan lead ids are broadcast into the history scan when there are at most this many.
MAX_BROADCAST_ORPHANS = 2_000_000


def orphan_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """History rows whose lead_id matches no raw lead row.

    The orphan ids are found from the distinct ids of both tables (a partial
    aggregation collapses a lead with a huge history), checkpointed, and counted.
    Up to ``MAX_BROADCAST_ORPHANS`` of them are broadcast into a semi join, so the
    history rows are filtered where they are read and never shuffled; beyond that
    the history is anti-joined to the lead ids, with adaptive execution splitting
    the partition of a hot lead.
    """
    checkpoint_root(history.sparkSession)
    history_ids = history.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    orphan_ids = history_ids.join(_lead_ids(raw), "lead_id", "left_anti").checkpoint(eager=True)
    if orphan_ids.limit(MAX_BROADCAST_ORPHANS + 1).count() <= MAX_BROADCAST_ORPHANS:
        found = history.join(F.broadcast(orphan_ids), "lead_id", "left_semi")
        # A NULL lead_id matches no lead row either.
        return found.unionByName(history.where(F.col("lead_id").isNull())).select(*history.columns)
    return history.join(_lead_ids(raw), "lead_id", "left_anti").select(*history.columns)


def stage_date_violations(history: DataFrame, strict: bool = False, stages=FUNNEL_STAGES) -> DataFrame:
    """Stage entries dated before the lead's previous stage entry (same day passes unless ``strict``).

    Ordered by stage then date, only the first row of a stage can fall before its
    predecessor, which is the last row of the nearest lower stage present. So one
    aggregation per lead (earliest and latest entry per stage) finds every violation.
    """
    n = len(stages)
    profile = lead_stage_profile(history, stages)
    rows = []
    for k in range(2, n + 1):
        prev = F.coalesce(*[F.col(f"last_entry_{j}") for j in range(k - 1, 0, -1)])
        rows.append(
            F.struct(
                F.lit(k).cast("tinyint").alias("stage_order"),
                F.col(first_entry_col(k)).alias("entry_date"),
                prev.alias("prev_entry_date"),
            )
        )
    return (
        profile.select("lead_id", F.explode(F.array(*rows)).alias("_v"))
        .select("lead_id", "_v.*")
        .where(
            (F.col("entry_date") <= F.col("prev_entry_date"))
            if strict
            else (F.col("entry_date") < F.col("prev_entry_date"))
        )
    )


def _count_if(p: Column) -> Column:
    return F.coalesce(F.sum(F.when(p, 1).otherwise(0).cast("long")), F.lit(0).cast("long"))


def _lead_rules() -> dict[str, Column]:
    """Breaches of each rule that a single lead row can break."""
    lid, src, stg, conv = F.col("lead_id"), F.col("lead_source"), F.col("sales_stage"), F.col("converted")
    broken = {
        "lead_id_not_null": lid.isNull(),
        "lead_id_max_10": F.char_length(lid) > MAX_LEAD_ID,
        "lead_source_not_null": src.isNull(),
        "lead_source_max_50": F.char_length(src) > MAX_LEAD_SOURCE,
        "date_created_not_null": F.col("date_created").isNull(),
        "sales_stage_not_null": stg.isNull(),
        "sales_stage_max_30": F.char_length(stg) > MAX_STAGE,
        "converted_not_null": conv.isNull(),
        "converted_enum": conv.isNotNull() & ~conv.isin(*CONVERTED_VALUES),
    }
    return {rule: _count_if(p).alias(rule) for rule, p in broken.items()}


def _history_rules() -> dict[str, Column]:
    """Breaches of each rule that a single history row can break."""
    lid, stage, order = F.col("lead_id"), F.col("stage"), F.col("stage_order")
    broken = {
        "lead_id_not_null": lid.isNull(),
        "lead_id_max_10": F.char_length(lid) > MAX_LEAD_ID,
        "stage_not_null": stage.isNull(),
        "stage_max_30": F.char_length(stage) > MAX_STAGE,
        "stage_order_not_null": order.isNull(),
        "stage_order_range": (order < 1) | (order > len(FUNNEL_STAGES)),
        "entry_date_not_null": F.col("entry_date").isNull(),
    }
    return {rule: _count_if(p).alias(rule) for rule, p in broken.items()}


def lead_row_counts(raw: DataFrame) -> DataFrame:
    """One row with the NULL counts of ``null_audit`` and the breaches of every rule on single leads.

    A report that needs both reads the leads once. It is an ordinary aggregation, since
    metrics observed beside another job count the rows of repeated tasks twice.
    """
    return raw.agg(*_null_counts(), *_lead_rules().values())


def constraint_violations(
    raw: DataFrame,
    history: DataFrame,
    lead_counts: DataFrame | None = None,
    duplicates: DataFrame | None = None,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Breaches of the declared column, domain and key rules, one row per (table, rule).

    Stored results of ``lead_row_counts``, ``duplicate_leads`` and ``orphan_history`` for the
    same tables can be given; the leads are then not read again.
    """
    hid = F.col("history_id")
    lead_rules, history_rules = _lead_rules(), _history_rules()
    if lead_counts is None:
        lead_counts = raw.agg(*lead_rules.values())
    # Repeated keys are counted apart, so that only the keys are shuffled for it.
    if duplicates is None:
        lead_keys = raw.agg((F.count("lead_id") - F.count_distinct("lead_id")).alias("lead_id_unique"))
    else:
        surplus = F.when(F.col("lead_id").isNotNull(), F.col("duplicates") - 1)
        lead_keys = duplicates.agg(F.coalesce(F.sum(surplus), F.lit(0)).alias("lead_id_unique"))
    history_keys = history.agg((F.count(hid) - F.count_distinct(hid)).alias("history_id_unique"))
    if orphans is None:
        # Rows per history lead first, so a lead with a huge history is one row in the anti join.
        per_lead = history.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(_n().alias("_rows"))
        unmatched = F.coalesce(F.sum("_rows"), F.lit(0)).cast("long")
        foreign_keys = per_lead.join(_lead_ids(raw), "lead_id", "left_anti").agg(unmatched.alias("lead_id_foreign_key"))
    else:
        foreign_keys = orphans.agg(F.count("lead_id").alias("lead_id_foreign_key"))

    def long_form(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
        return df.select(*rules).unpivot([], rules, "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
        )

    return (
        long_form(lead_counts, "raw_leads", list(lead_rules))
        .unionByName(long_form(lead_keys, "raw_leads", ["lead_id_unique"]))
        .unionByName(long_form(history.agg(*history_rules.values()), "stage_history", list(history_rules)))
        .unionByName(long_form(history_keys, "stage_history", ["history_id_unique"]))
        .unionByName(long_form(foreign_keys, "stage_history", ["lead_id_foreign_key"]))
    )


# Columns of the cleaned leads that take their values from a list.
LISTED_COLUMNS = ("lead_source", "sales_stage", "response_bucket", "converted")


def listed_values(leads: DataFrame) -> DataFrame:
    """Each distinct value, NULL included, of the cleaned leads' listed columns."""
    return category_values(leads, LISTED_COLUMNS)


def clean_leads_audit(leads: DataFrame, sources: DataFrame, stages: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per column of the cleaned leads: leads without a value, distinct values, and leads with an unlisted value.

    ``sources``, ``stages`` and ``buckets`` are the reference tables that list what a
    column may hold; columns without a list have NULL unexpected leads. Equal values are
    counted on each task first, so only distinct ones are shuffled.
    """
    names = F.array(*[F.lit(c) for c in LEAD_COLUMNS])
    counts = (
        leads.select(*[F.col(c).cast("string") for c in LEAD_COLUMNS])
        .unpivot([], list(LEAD_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(_n().alias("leads"))
    )
    listed = (
        sources.select(F.lit("lead_source").alias("column_name"), F.col("source_name").alias("value"))
        .union(stages.select(F.lit("sales_stage"), "stage"))
        .union(buckets.select(F.lit("response_bucket"), "bucket_label"))
        .union(stages.sparkSession.range(1).select(F.lit("converted"), F.explode(F.array(*[F.lit(v) for v in CONVERTED_VALUES]))))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    missing, unlisted = F.col("value").isNull(), F.col("value").isNotNull() & F.col("listed").isNull()
    found = (
        counts.join(listed, ["column_name", "value"], "left")
        .groupBy("column_name")
        .agg(
            F.sum(F.when(missing, F.col("leads")).otherwise(0)).alias("nulls"),
            F.count("value").alias("values"),
            F.sum(F.when(unlisted, F.col("leads")).otherwise(0)).alias("unlisted"),
        )
    )
    every = leads.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    zero = F.lit(0).cast("long")
    return every.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", zero).alias("null_leads"),
        F.coalesce("values", zero).alias("distinct_values"),
        F.when(F.col("column_name").isin(*LISTED_COLUMNS), F.coalesce("unlisted", zero)).alias("unexpected_leads"),
    )


def final_stage_mismatch(leads: DataFrame, history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Cleaned leads whose final stage differs from the furthest stage in their history."""
    furthest = lead_stage_profile(history, stages).select(
        "lead_id", F.col("max_stage_order").alias("max_history_stage")
    )
    position = funnel_position("sales_stage", stages)
    final = F.when(position > 0, position).cast("tinyint")
    return (
        leads.select("lead_id", "sales_stage", final.alias("final_stage_order"))
        .join(furthest, "lead_id")
        .where(F.col("final_stage_order").isNull() | (F.col("final_stage_order") != F.col("max_history_stage")))
    )


def skipped_stages(history: DataFrame) -> DataFrame:
    """Leads whose history reaches a stage without every earlier stage."""
    profile = lead_stage_profile(history).select("lead_id", "max_stage_order", "stage_set")
    expected = F.sequence(F.lit(1), F.col("max_stage_order").cast("int"))
    missing = F.filter(expected, lambda s: ~F.array_contains(F.col("stage_set"), s.cast("tinyint")))
    return (
        profile.where(F.col("max_stage_order") >= 1)
        .select(
            "lead_id",
            "max_stage_order",
            F.size("stage_set").cast("long").alias("stages_present"),
            F.transform(missing, lambda s: s.cast("tinyint")).alias("missing_stages"),
        )
        .where(F.size("missing_stages") > 0)
    )


def leads_without_history(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Cleaned leads with no stage-history row at all."""
    history_leads = history.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    return leads.join(history_leads, "lead_id", "left_anti").select(
        "lead_id", "lead_source", "date_created", "sales_stage"
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

DUPLICATE_LEADS_SQL = """
SELECT lead_id, count(*) AS duplicates FROM raw_leads GROUP BY lead_id HAVING count(*) > 1"""

NULL_AUDIT_SQL = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_{c}" for c in RAW_COLUMNS
) + " FROM raw_leads"

CATEGORY_VALUES_SQL = """
SELECT 'lead_source' AS column_name, lead_source AS value FROM raw_leads
UNION SELECT 'sales_stage', sales_stage FROM raw_leads
UNION SELECT 'converted', converted FROM raw_leads"""

DEAL_VALUE_CONSISTENCY_SQL = """
SELECT converted, count(*) AS leads,
       CAST(sum(CASE WHEN deal_value > 0 THEN 1 WHEN deal_value IS NOT NULL THEN 0 END) AS BIGINT) AS has_deal_value
FROM raw_leads GROUP BY converted"""

RESPONSE_OUTLIERS_SQL = """
SELECT DISTINCT lead_id, lead_source, response_hours AS over_30_days_response
FROM raw_leads WHERE response_hours > 720"""

DATE_RANGE_SQL = "SELECT min(date_created) AS earliest_lead, max(date_created) AS latest_lead FROM raw_leads"

ORPHAN_HISTORY_SQL = """
SELECT h.* FROM stage_history h
WHERE NOT EXISTS (SELECT 1 FROM raw_leads r WHERE r.lead_id = h.lead_id)"""

STAGE_DATE_VIOLATIONS_SQL = """
SELECT lead_id, stage_order, entry_date, prev_entry_date
FROM (SELECT lead_id, stage_order, entry_date,
             lag(entry_date) OVER (PARTITION BY lead_id ORDER BY stage_order, entry_date) AS prev_entry_date
      FROM stage_history)
WHERE entry_date < prev_entry_date"""

_CV_LEADS = [
    ("lead_id_not_null", "count(*) FILTER (WHERE lead_id IS NULL)"),
    ("lead_id_max_10", "count(*) FILTER (WHERE length(lead_id) > 10)"),
    ("lead_id_unique", "count(lead_id) - count(DISTINCT lead_id)"),
    ("lead_source_not_null", "count(*) FILTER (WHERE lead_source IS NULL)"),
    ("lead_source_max_50", "count(*) FILTER (WHERE length(lead_source) > 50)"),
    ("date_created_not_null", "count(*) FILTER (WHERE date_created IS NULL)"),
    ("sales_stage_not_null", "count(*) FILTER (WHERE sales_stage IS NULL)"),
    ("sales_stage_max_30", "count(*) FILTER (WHERE length(sales_stage) > 30)"),
    ("converted_not_null", "count(*) FILTER (WHERE converted IS NULL)"),
    ("converted_enum", "count(*) FILTER (WHERE converted NOT IN ('Yes', 'No'))"),
]
_CV_HISTORY = [
    ("history_id_unique", "count(history_id) - count(DISTINCT history_id)"),
    ("lead_id_not_null", "count(*) FILTER (WHERE lead_id IS NULL)"),
    ("lead_id_max_10", "count(*) FILTER (WHERE length(lead_id) > 10)"),
    ("lead_id_foreign_key",
     "count(*) FILTER (WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT lead_id FROM raw_leads WHERE lead_id IS NOT NULL))"),
    ("stage_not_null", "count(*) FILTER (WHERE stage IS NULL)"),
    ("stage_max_30", "count(*) FILTER (WHERE length(stage) > 30)"),
    ("stage_order_not_null", "count(*) FILTER (WHERE stage_order IS NULL)"),
    ("stage_order_range", "count(*) FILTER (WHERE stage_order < 1 OR stage_order > 5)"),
    ("entry_date_not_null", "count(*) FILTER (WHERE entry_date IS NULL)"),
]
CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [f"SELECT 'raw_leads' AS table_name, '{r}' AS rule, CAST({e} AS BIGINT) AS violations FROM raw_leads" for r, e in _CV_LEADS]
    + [f"SELECT 'stage_history', '{r}', CAST({e} AS BIGINT) FROM stage_history" for r, e in _CV_HISTORY]
)

FINAL_STAGE_MISMATCH_SQL = _q.with_clean_leads(f"""
SELECT lead_id, sales_stage, final_stage_order, max_history_stage
FROM (SELECT c.lead_id, c.sales_stage,
             CAST(NULLIF({_q.stage_position('c.sales_stage')}, 0) AS TINYINT) AS final_stage_order,
             m.max_history_stage
      FROM clean_leads c
      JOIN (SELECT lead_id, max(stage_order) AS max_history_stage FROM stage_history GROUP BY lead_id) m
        ON c.lead_id = m.lead_id)
WHERE final_stage_order IS NULL OR final_stage_order <> max_history_stage""")

SKIPPED_STAGES_SQL = """
SELECT lead_id, max_stage_order, stages_present, missing_stages
FROM (SELECT lead_id, max(stage_order) AS max_stage_order, count(DISTINCT stage_order) AS stages_present,
             CAST(list_filter(range(1, max(stage_order) + 1),
                              lambda x: NOT list_contains(CAST(list(DISTINCT stage_order) AS BIGINT[]), x)) AS TINYINT[])
               AS missing_stages
      FROM stage_history GROUP BY lead_id)
WHERE len(missing_stages) > 0"""

LEADS_WITHOUT_HISTORY_SQL = _q.with_clean_leads("""
SELECT lead_id, lead_source, date_created, sales_stage FROM clean_leads c
WHERE NOT EXISTS (SELECT 1 FROM stage_history h WHERE h.lead_id = c.lead_id)""")

_LISTS = {
    "lead_source": "SELECT source_name FROM lead_sources",
    "sales_stage": "SELECT stage FROM funnel_stages",
    "response_bucket": "SELECT bucket_label FROM response_buckets",
    "converted": "SELECT unnest(['Yes', 'No'])",
}
CLEAN_LEADS_AUDIT_SQL = _q.with_clean_leads("\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_leads, count(DISTINCT {c}) AS distinct_values, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_LISTS[c]}))" if c in _LISTS else "NULL")
    + " AS unexpected_leads FROM clean_leads"
    for c in LEAD_COLUMNS
))
