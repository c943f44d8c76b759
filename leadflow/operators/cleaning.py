"""Turning raw lead snapshots into the cleaned leads table.

The steps run in a fixed order: keep each lead's latest snapshot, standardise the
categorical text, null out invalid deal values, fill missing response hours with
the source median, derive the contact date, the response band and the calendar
columns. Casing must precede the median, and the median must precede the contact
date and the band, because both read the filled hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import month_label, response_bucket, title_case
from leadflow.schema import HOURS_TYPE, LEAD_COLUMNS, RAW_COLUMNS, RESPONSE_BUCKETS
from leadflow.functions import sqltext as _q

# Source medians are inlined into the plan as a literal lookup when there are at
# most this many distinct sources; beyond it they are joined instead.
MAX_INLINE_GROUPS = 10_000


def latest_snapshots(raw: DataFrame) -> DataFrame:
    """One row per lead_id: the snapshot with the greatest exported_at.

    Each column is taken with its own ``max_by(column, exported_at)``. Rows equal
    in lead_id and exported_at are copies, so every column comes from the same
    snapshot, and a query that reads two cleaned columns scans only those (plus
    the key and export time): unused aggregates are pruned. A partial aggregation
    on each task collapses repeats before the shuffle, so a lead with many
    snapshots, or a large group of copies, never lands whole on one task.
    """
    others = [c for c in raw.columns if c not in ("lead_id", "exported_at")]
    t = F.col("exported_at")
    latest = raw.groupBy("lead_id").agg(*[F.max_by(c, t).alias(c) for c in others], F.max(t).alias("exported_at"))
    return latest.select(*raw.columns)


def standardize_categories(df: DataFrame, cols=("lead_source", "sales_stage")) -> DataFrame:
    """Trim and title-case the categorical columns."""
    return df.withColumns({c: title_case(c) for c in cols})


def null_invalid_deal_values(df: DataFrame) -> DataFrame:
    """Zero and negative deal values become NULL; the conversion flag is kept."""
    return df.withColumn("deal_value", F.when(F.col("deal_value") > 0, F.col("deal_value")))


def median_hours(hours: Column) -> Column:
    """Exact median of DECIMAL(6,1) hours, rounded half away from zero to one decimal.

    The median is taken over whole tenths, so an even count gives an exact .5 and
    rounding it once is exact.
    """
    m = F.median((hours * 10).cast("long"))
    return (F.round(m, 0).cast("decimal(8,0)") / 10).cast(HOURS_TYPE)


def source_medians(snapshots: DataFrame, by: str = "lead_source") -> DataFrame:
    """Per ``by`` value (NULL is a group): hours present, hours missing, rounded exact median."""
    h = F.col("response_hours")
    return snapshots.groupBy(by).agg(
        F.count(h).alias("leads_with_hours"),
        (F.count(F.lit(1)) - F.count(h)).alias("leads_missing_hours"),
        median_hours(h).alias("median_response_hours"),
    )


def impute_response_hours(df: DataFrame, by: str = "lead_source", medians: DataFrame | None = None) -> DataFrame:
    """Fill NULL response_hours with the exact median of the same ``by`` group.

    ``medians`` (``by``, ``median_response_hours``) defaults to the medians of ``df``
    itself. They are a small aggregate, one row per source: they are computed in one
    job and, when their number is within ``MAX_INLINE_GROUPS``, inlined as a literal
    lookup, so that lead rows are never shuffled by source (a third of all leads may
    share one source). A larger lookup falls back to a join on the source.
    """
    if medians is None:
        medians = source_medians(df, by)
    medians = medians.select(by, "median_response_hours")
    rows = medians.limit(MAX_INLINE_GROUPS + 1).collect()
    if len(rows) <= MAX_INLINE_GROUPS:
        null_group = None
        pairs = []
        for r in rows:
            if r[0] is None:
                null_group = r[1]
            elif r[1] is not None:
                pairs += [F.lit(r[0]), F.lit(r[1]).cast(HOURS_TYPE)]
        key = F.col(by)
        if pairs:
            looked_up = F.try_element_at(F.create_map(*pairs), key)
        else:
            looked_up = F.lit(None).cast(HOURS_TYPE)
        fill = F.when(key.isNull(), F.lit(null_group).cast(HOURS_TYPE)).otherwise(looked_up)
        return df.withColumn("response_hours", F.coalesce(F.col("response_hours"), fill))
    joined = df.join(
        medians.withColumnRenamed(by, "_by"), df[by].eqNullSafe(F.col("_by")), "left"
    )
    return joined.withColumn(
        "response_hours", F.coalesce(F.col("response_hours"), F.col("median_response_hours"))
    ).drop("_by", "median_response_hours")


def derive_first_contact(df: DataFrame) -> DataFrame:
    """A missing contact date is creation date plus whole days of response hours."""
    days = F.floor(F.col("response_hours") / 24).cast("int")
    return df.withColumn(
        "first_contact_time",
        F.coalesce(F.col("first_contact_time"), F.date_add(F.col("date_created"), days)),
    )


def bucket_response_time(df: DataFrame, buckets=RESPONSE_BUCKETS) -> DataFrame:
    """Add the response band (upper bounds inclusive); NULL hours stay NULL."""
    return df.withColumn("response_bucket", response_bucket("response_hours", buckets))


def derive_calendar(df: DataFrame) -> DataFrame:
    """Add the creation month label ('Jan 2024') and month number (1-12)."""
    return df.withColumns(
        {
            "month": month_label("date_created"),
            "month_num": F.month("date_created").cast("tinyint"),
        }
    )


def clean_leads(raw: DataFrame) -> DataFrame:
    """The cleaned leads table: one row per lead, in the declared column order.

    The source medians are computed from a narrow copy of the latest snapshots
    (lead, export time, source and hours only), so the preparatory job shuffles
    four columns rather than whole rows.
    """
    snapshots = standardize_categories(latest_snapshots(raw.select(*RAW_COLUMNS)))
    medians = source_median_response(raw)
    return (
        snapshots.transform(null_invalid_deal_values)
        .transform(lambda df: impute_response_hours(df, medians=medians))
        .transform(derive_first_contact)
        .transform(bucket_response_time)
        .transform(derive_calendar)
        .select(*LEAD_COLUMNS)
    )


def clean_lead_facts(raw: DataFrame) -> DataFrame:
    """The cleaned leads without the columns that depend on response hours.

    Equal to ``clean_leads`` in every column it has. It needs no channel medians, so it
    starts no preparatory job and reads the export once.
    """
    columns = [c for c in RAW_COLUMNS if c not in ("response_hours", "first_contact_time")]
    snapshots = standardize_categories(latest_snapshots(raw.select(*columns)))
    facts = snapshots.transform(null_invalid_deal_values).transform(derive_calendar)
    return facts.select(*[c for c in LEAD_COLUMNS if c in facts.columns])


def source_median_response(raw: DataFrame) -> DataFrame:
    """The medians used to fill missing hours: per cleaned source, before any filling."""
    narrow = raw.select("lead_id", "exported_at", "lead_source", "response_hours")
    return source_medians(standardize_categories(latest_snapshots(narrow), ("lead_source",)))


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

CLEAN_LEADS_SQL = _q.with_clean_leads("SELECT * FROM clean_leads")

SOURCE_MEDIAN_RESPONSE_SQL = f"""
SELECT lead_source, count(response_hours) AS leads_with_hours,
       count(*) - count(response_hours) AS leads_missing_hours,
       CAST(CAST(round(median(CAST(response_hours * 10 AS BIGINT))) AS DECIMAL(9,0)) / 10 AS DECIMAL(6,1))
         AS median_response_hours
FROM (SELECT {_q.title_case('lead_source')} AS lead_source, response_hours FROM raw_leads
      QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY exported_at DESC) = 1)
GROUP BY 1"""
