"""Running totals over a whole table without passing it through one task.

The rows are range-partitioned in the wanted order and checkpointed, so that their
places are fixed. Each partition sums up its own rows; the partitions' totals (one
row per partition and group) then say where each partition begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import checkpoint_root


def running_totals(rows: DataFrame, order: list[str], size: str, group: str | None = None) -> DataFrame:
    """Add ``before`` (the sum of ``size`` over all earlier rows) and ``rank`` (their number).

    Rows are in the order of ``order``; ties keep the order in which they are read.
    With ``group``, totals run within each of its values, which must be few.
    """
    checkpoint_root(rows.sparkSession)
    key = F.col(group) if group else F.lit(0)
    read = rows.withColumn("_group", key).withColumn("_read", F.monotonically_increasing_id())
    # The reading order splits even rows that are equal in every column.
    keys = ["_group", *order, "_read"]
    placed = (
        read.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .drop("_read")
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint()
    )
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        placed.groupBy("_part", "_group")
        .agg(F.sum(size).alias("total"), F.count("*").alias("n"))
        .select("_part", "_group", F.sum("total").over(earlier).alias("total"), F.sum("n").over(earlier).alias("n"))
    )
    within = Window.partitionBy("_part", "_group").orderBy("_place")
    zero = F.lit(0).cast("long")
    return (
        placed.withColumn("before", F.sum(size).over(within) - F.col(size))
        .withColumn("rank", F.row_number().over(within).cast("long") - 1)
        .join(F.broadcast(begins), ["_part", "_group"])
        .withColumn("before", F.col("before") + F.coalesce("total", zero))
        .withColumn("rank", F.col("rank") + F.coalesce("n", zero))
        .drop("_part", "_group", "_place", "total", "n")
    )
