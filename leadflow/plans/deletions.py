"""Removing what is stored about leads that were deleted from the CRM."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root
from leadflow.sources.sinks import write_table

# Ids of deleted leads are broadcast when there are at most this many.
MAX_BROADCAST_LEADS = 2_000_000


def purge_deleted_leads(spark: SparkSession, raw: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table to ``out/<name>`` without the rows of leads that the export no longer has.

    Rows that stay are unchanged, repeats included; a row without a lead id refers to no
    lead and goes. Returns one row per table: rows kept and removed, and distinct deleted
    leads. The given tables aren't touched, and ``out`` must not hold them; a rerun after a
    stop writes all results anew, which finishes the removal.

    The deleted ids come from the distinct ids of both sides. Up to ``MAX_BROADCAST_LEADS``
    (counted first) filter the table where it is read, so no hot lead's rows are shuffled.
    """
    checkpoint_root(spark)
    present = raw.select("lead_id").where("lead_id IS NOT NULL").distinct().checkpoint()
    counts = []
    for name, table in tables.items():
        deleted = table.select("lead_id").where("lead_id IS NOT NULL").distinct().join(present, "lead_id", "left_anti").checkpoint()
        n_deleted = deleted.count()
        listed = F.broadcast(deleted) if n_deleted <= MAX_BROADCAST_LEADS else deleted
        kept = table.where("lead_id IS NOT NULL").join(listed, "lead_id", "left_anti").select(*table.columns)
        n_kept = spark.read.parquet(write_table(kept, posixpath.join(out, name))).count()
        counts.append((name, n_kept, table.count() - n_kept, n_deleted))
    return spark.createDataFrame(counts, "table_name string, rows_kept long, rows_removed long, leads_removed long")


# Plain-SQL restatement (DuckDB dialect) --------------------------------------

PURGE_DELETED_LEADS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (present) AS rows_kept, count(*) FILTER (NOT present) AS rows_removed,
       count(DISTINCT lead_id) FILTER (NOT present) AS leads_removed
FROM (SELECT lead_id, lead_id IS NOT NULL AND lead_id IN (SELECT lead_id FROM raw_leads WHERE lead_id IS NOT NULL) AS present FROM {name})"""
    for name in ("stage_history", "lead_owners", "lead_losses")
)
