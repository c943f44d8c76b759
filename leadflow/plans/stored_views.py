"""Cleaned tables and report views stored in a catalogue, for dashboard tools and later sessions.

The views are plain SQL over the two tables, so they belong to the catalogue and answer
from whatever rows the tables hold. They return the rows of the operators in
``leadflow.operators.reports``. Each publication writes its tables to new folders and
then points the catalogue's tables there, so a query reads either the old rows or the new.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadflow.schema import BUCKET_LABELS, FAST_RESPONSE_HOURS, FUNNEL_STAGES, SPEED_FAST, SPEED_SLOW

TABLES = ("sales_leads", "lead_stage_history")


def _ratio(num: str, den: str, scale: int = 1, factor: int = 1) -> str:
    """SQL for ``factor * num / den``, rounded half away from zero to ``scale`` decimals; NULL if ``den`` is 0."""
    n, d = f"CAST({num} AS DECIMAL(38,0))", f"CAST(nullif({den}, 0) AS DECIMAL(38,0))"
    size = f"(2 * abs({n}) * {factor * 10**scale} + {d}) div (2 * {d})"
    return f"CAST(sign({n}) * ({size}) AS DOUBLE) / {10**scale}"


def _positions(column: str, names: tuple[str, ...]) -> str:
    return "CASE " + " ".join(f"WHEN {column} = '{name}' THEN {k}" for k, name in enumerate(names, 1)) + " ELSE 0 END"


_STAGE = "CASE stage_order " + " ".join(f"WHEN {k} THEN '{name}'" for k, name in enumerate(FUNNEL_STAGES, 1)) + " END"
_WON = "count_if(converted = 'Yes')"
_RATE = _ratio(_WON, "count(*)", 1, 100)
_REVENUE = "CAST(sum(coalesce(deal_value, 0)) AS DECIMAL(22,0))"
_REACHED = "(SELECT stage_order, count(DISTINCT lead_id) AS leads_reached FROM {db}.lead_stage_history GROUP BY stage_order)"

VIEWS = {
    "vw_source_performance": f"""
SELECT lead_source, count(*) AS total_leads, {_WON} AS converted_leads, {_RATE} AS conversion_rate_pct,
       {_ratio("sum(deal_value) FILTER (WHERE converted = 'Yes')", "count(deal_value) FILTER (WHERE converted = 'Yes')", 0)} AS avg_deal_value,
       {_REVENUE} AS total_revenue,
       {_ratio("sum(CAST(response_hours * 10 AS BIGINT))", "count(response_hours) * 10")} AS avg_response_hours
FROM {{db}}.sales_leads GROUP BY lead_source""",
    "vw_monthly_trend": f"""
SELECT year(date_created) AS year, month_num, month AS month_label, count(*) AS total_leads, {_WON} AS conversions,
       {_RATE} AS conversion_rate_pct, {_REVENUE} AS monthly_revenue
FROM {{db}}.sales_leads GROUP BY year(date_created), month_num, month""",
    "vw_pipeline_funnel": f"SELECT {_STAGE} AS stage, stage_order, leads_reached FROM {_REACHED}",
    "vw_pipeline_dropoff": f"""
SELECT {_STAGE} AS stage, stage_order, leads_reached, coalesce(before - leads_reached, 0) AS leads_dropped,
       CASE WHEN before IS NULL THEN 0D ELSE {_ratio("(before - leads_reached)", "before", 1, 100)} END AS drop_off_rate_pct
FROM (SELECT *, lag(leads_reached) OVER (ORDER BY stage_order) AS before FROM {_REACHED})""",
    "vw_response_time": f"""
SELECT response_bucket, {_positions("response_bucket", BUCKET_LABELS)} AS bucket_order, count(*) AS total_leads, {_WON} AS converted,
       {_RATE} AS conversion_rate_pct
FROM {{db}}.sales_leads GROUP BY response_bucket""",
    "vw_full_data": f"""
SELECT leads.lead_id, lead_source, date_created, first_contact_time, response_hours, response_bucket, sales_stage, converted,
       CASE WHEN converted = 'Yes' THEN 1 ELSE 0 END AS converted_flag, deal_value, month, month_num,
       concat('Q', CAST((month_num + 2) div 3 AS STRING)) AS quarter,
       CASE WHEN response_hours <= {FAST_RESPONSE_HOURS} THEN '{SPEED_FAST}' ELSE '{SPEED_SLOW}' END AS response_speed,
       opened.entry_date AS pipeline_start_date, closed.entry_date AS close_date,
       datediff(closed.entry_date, opened.entry_date) AS days_to_close
FROM {{db}}.sales_leads AS leads
LEFT JOIN {{db}}.lead_stage_history AS opened ON opened.lead_id = leads.lead_id AND opened.stage_order = 1
LEFT JOIN {{db}}.lead_stage_history AS closed ON closed.lead_id = leads.lead_id AND closed.stage_order = {len(FUNNEL_STAGES)}""",
}


def _point_table(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to the new ``folder`` and make the catalogue's table ``name`` read them."""
    rows.write.parquet(folder)
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return
    # The columns have changed or the table is new; its files, if any, stay where they are.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")


def publish_report_views(spark: SparkSession, leads: DataFrame, history: DataFrame, database: str, path: str) -> DataFrame:
    """Store the cleaned leads, the stage history and six report views in ``database``.

    The database is created if absent, under ``path``, as are the tables' files. All eight
    objects replace earlier ones of the same name. Returns one row for each:
    ``object_name``, ``object_type`` ('table' or 'view') and ``row_count``, counted by
    reading the object by its name. With a shared catalogue, other sessions see them too; one
    that has read an earlier table sees new rows after ``REFRESH TABLE``.
    """
    db = f"`{database}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{posixpath.join(path, 'database')}'")
    publication = posixpath.join(path, f"tables-{uuid.uuid4().hex[:12]}")
    for name, rows in zip(TABLES, (leads, history), strict=True):
        _point_table(spark, f"{db}.{name}", rows, posixpath.join(publication, name))
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query.replace('{db}', db)}")
    counts = [
        spark.sql(f"SELECT '{name}' AS object_name, '{kind}' AS object_type, count(*) AS row_count FROM {db}.{name}")
        for kind, names in (("table", TABLES), ("view", VIEWS))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
