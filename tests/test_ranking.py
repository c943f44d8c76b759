"""Global ranks and value tiles agree with a single-task window (the brute-force definition)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.ranking import equal_count_tile, global_rank


@pytest.mark.parametrize("n", [1, 3, 4, 6, 14, 997])
def test_rank_and_tiles_match_window(spark, n):
    # Many ties on value, broken by id, across several partitions.
    df = spark.range(n).select(
        F.format_string("L%05d", (F.col("id") * 7919) % 100003).alias("lead_id"),
        (F.col("id") % 5).alias("v"),
    ).repartition(7)
    ranked = global_rank(df, ["v", "lead_id"], "r")
    got = ranked.select("lead_id", "r", equal_count_tile(F.col("r"), F.col("_rank_total"), 4).alias("t"))
    w = Window.orderBy("v", "lead_id")
    want = df.select("lead_id", F.row_number().over(w).alias("r"), F.ntile(4).over(w).alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
