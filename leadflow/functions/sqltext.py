"""Fragments for the plain-SQL (DuckDB dialect) statements that restate each query.

The statements beside each operator say in SQL what the operator returns, over
tables registered under their own names (``raw_leads``, ``stage_history``). The
test suite runs them with DuckDB on the same Parquet files and compares results.
They are written from the definitions, not from the Spark plans.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int = 1, factor: int = 1) -> str:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals; NULL if den is 0."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(NULLIF(({den}), 0) AS HUGEINT)"
    mult = factor * 10**scale
    return (
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END"
        f" * ((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))::DOUBLE / {10**scale})"
    )


def title_case(col: str) -> str:
    """Trim, upper-case the first letter of each space-separated word, lower-case the rest."""
    return (
        f"array_to_string(list_transform(string_split(trim({col}), ' '),"
        f" lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    )


def stage_name(col: str) -> str:
    return (
        f"CASE {col} WHEN 1 THEN 'Initial Contact' WHEN 2 THEN 'Qualified Lead'"
        f" WHEN 3 THEN 'Sales Meeting' WHEN 4 THEN 'Proposal Sent' WHEN 5 THEN 'Deal Closed' END"
    )


def stage_position(col: str) -> str:
    return (
        f"CASE {col} WHEN 'Initial Contact' THEN 1 WHEN 'Qualified Lead' THEN 2"
        f" WHEN 'Sales Meeting' THEN 3 WHEN 'Proposal Sent' THEN 4 WHEN 'Deal Closed' THEN 5 ELSE 0 END"
    )


WON = "CASE WHEN converted = 'Yes' THEN 1 ELSE 0 END"
N = "count(*)"
WON_SUM = f"CAST(sum({WON}) AS BIGINT)"
RATE = ratio(f"sum({WON})", "count(*)", 1, 100)
HOURS = ratio("sum(CAST(response_hours * 10 AS BIGINT))", "count(response_hours) * 10", 1)
WON_DEAL = ratio(
    "sum(CASE WHEN converted = 'Yes' THEN deal_value END)",
    "count(CASE WHEN converted = 'Yes' THEN deal_value END)",
    0,
)
REV = "CAST(sum(deal_value) AS DECIMAL(22,0))"
REV0 = "CAST(sum(coalesce(deal_value, 0)) AS DECIMAL(22,0))"
YEAR = "CAST(year(date_created) AS INTEGER)"
QUARTER = "'Q' || CAST((month_num - 1) // 3 + 1 AS VARCHAR)"

CLEAN_LEADS_CTE = f"""
_snap AS (
  SELECT * FROM raw_leads
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY exported_at DESC) = 1
),
_std AS (
  SELECT lead_id, {title_case('lead_source')} AS lead_source, date_created, first_contact_time,
         response_hours, {title_case('sales_stage')} AS sales_stage, converted,
         CASE WHEN deal_value > 0 THEN deal_value END AS deal_value
  FROM _snap
),
_med AS (
  SELECT lead_source,
         CAST(CAST(round(median(CAST(response_hours * 10 AS BIGINT))) AS DECIMAL(9,0)) / 10 AS DECIMAL(6,1)) AS m
  FROM _std GROUP BY lead_source
),
_filled AS (
  SELECT s.lead_id, s.lead_source, s.date_created, s.first_contact_time,
         coalesce(s.response_hours, _med.m) AS response_hours, s.sales_stage, s.converted, s.deal_value
  FROM _std s LEFT JOIN _med ON s.lead_source IS NOT DISTINCT FROM _med.lead_source
),
clean_leads AS (
  SELECT lead_id, lead_source, date_created,
         coalesce(first_contact_time, date_created + CAST(floor(response_hours / 24) AS INTEGER)) AS first_contact_time,
         response_hours,
         CASE WHEN response_hours IS NULL THEN NULL
              WHEN response_hours <= 1 THEN '0–1 hr'
              WHEN response_hours <= 4 THEN '1–4 hrs'
              WHEN response_hours <= 24 THEN '4–24 hrs'
              ELSE '24+ hrs' END AS response_bucket,
         sales_stage, converted, deal_value,
         strftime(date_created, '%b %Y') AS month,
         CAST(month(date_created) AS TINYINT) AS month_num
  FROM _filled
)"""


def with_clean_leads(body: str, *more_ctes: str) -> str:
    """Prefix a statement with the cleaned-leads definition (and further CTEs)."""
    ctes = ",\n".join([CLEAN_LEADS_CTE, *more_ctes])
    return f"WITH {ctes}\n{body}"
