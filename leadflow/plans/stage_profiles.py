"""A stored stage profile per lead, kept up to date with new history rows only.

The stage history is the largest table, and every funnel query starts by reducing it to
one row per lead. That row can be stored instead: earliest and latest entries and the
set of stages only ever widen, so new rows are merged into it without reading the old
ones. The operators in ``leadflow.operators.funnel`` take the stored profiles in place
of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.funnel import lead_stage_profile
from leadflow.session import checkpoint_root
from leadflow.sources.sinks import BUCKETS, merge_groups, read_current

OVERLAP = "INTERVAL 1 DAY"


def _widened(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """One profile per lead from several: a partial aggregation, as every column takes a minimum, maximum or union."""

    def wider(c: str):
        if c == "stage_set":
            return F.array_sort(F.array_distinct(F.flatten(F.collect_set(c))))
        return F.min(c) if c.startswith("first_") else F.max(c)

    return profiles.groupBy("lead_id").agg(*[wider(c).alias(c) for c in columns if c != "lead_id"]).select(*columns)


def merge_stage_profiles(spark: SparkSession, root: str, history: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge history rows into the profiles at ``root``; return the new version of the table.

    Merging rows again, in other batches or in another order gives the same table. It has
    the columns of ``lead_stage_profile`` but ``history_rows``, which repeated rows would
    change, and ``recorded_until``, when the CRM wrote the lead's newest row.
    """
    checkpoint_root(spark)
    profile = lead_stage_profile(history).drop("history_rows")
    until = history.groupBy("lead_id").agg(F.max("recorded_at").alias("recorded_until"))
    same = F.col("lead_id").eqNullSafe(F.col("_lead"))
    batch = profile.join(until.withColumnRenamed("lead_id", "_lead"), same).drop("_lead").checkpoint()
    return merge_groups(spark, root, batch, "lead_id", lambda rows: _widened(rows, batch.columns), buckets)


def update_stage_profiles(spark: SparkSession, root: str, history: DataFrame, overlap: str = OVERLAP) -> DataFrame:
    """Bring the profiles at ``root`` up to date with the history table; return them.

    Only rows written since the last update are read, and those of the ``overlap`` before
    it, for writes that were still under way then; rows without a time are read every time.
    Rows that were deleted from the history stay in the profiles until ``root`` is built anew.
    """
    stored = read_current(spark, root)
    newest = stored.agg(F.max("recorded_until")).first()[0] if stored is not None else None
    if newest is not None:
        history = history.where(F.col("recorded_at").isNull() | (F.col("recorded_at") >= F.lit(newest).cast(history.schema["recorded_at"].dataType) - F.expr(overlap)))
    return merge_stage_profiles(spark, root, history)
