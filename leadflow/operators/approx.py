"""Approximate aggregates for very large inputs, with stated error bounds.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark); quantiles use Spark's Greenwald-Khanna summaries. Both merge per-task partial states, so a hot key or
a huge group costs one fixed-size state per task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.labels import canonical_stage
from leadflow.session import checkpoint_root

# Log2 of the number of sketch buckets: 2^16 buckets give a relative standard
# error of about 0.4%, keeping the 2% bound at five standard errors.
SKETCH_LG_K = 16
# Stages whose estimate is below this are recounted exactly, so small counts
# (well under it) are never approximated.
EXACT_BELOW = 1000
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_funnel_reach(history: DataFrame) -> DataFrame:
    """Estimated distinct leads per stage present; small stages are counted exactly.

    The sketch pass is checkpointed (a handful of rows), then only the rows of
    stages with a small estimate are scanned again for an exact count.
    """
    checkpoint_root(history.sparkSession)
    estimates = (
        history.groupBy("stage_order")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", SKETCH_LG_K)).alias("_estimate"))
        .checkpoint(eager=True)
    )
    # At most one row per stage_order value (a TINYINT), so this list is bounded.
    small = [r[0] for r in estimates.where(F.col("_estimate") < EXACT_BELOW).select("stage_order").collect()]
    result = estimates.withColumn("_exact", F.lit(None).cast("long"))
    if small:
        exact = (
            history.where(F.col("stage_order").isin(small))
            .groupBy("stage_order")
            .agg(F.count_distinct("lead_id").alias("_exact_small"))
        )
        result = result.join(exact, "stage_order", "left").withColumn("_exact", F.col("_exact_small"))
    return result.select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double").alias("leads_reached_approx"),
    )


def approx_median_response_by_source(leads: DataFrame) -> DataFrame:
    """Per source: the number of leads with hours and an approximate median (a stored value)."""
    h = F.col("response_hours")
    return leads.groupBy("lead_source").agg(
        F.count(h).alias("leads_with_hours"),
        F.percentile_approx(h, 0.5, QUANTILE_ACCURACY).alias("approx_median_hours"),
    )


def approx_deal_value_quartiles(leads: DataFrame) -> DataFrame:
    """The number of valued deals and approximate 25th, 50th and 75th percentiles (stored values)."""
    v = F.col("deal_value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return leads.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("deals"), q.alias("_q")).select(
        "deals",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )
