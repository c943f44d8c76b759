"""Exact ratios: rounding half away from zero from integer totals."""

import pytest
from pyspark.sql import functions as F

from leadflow.functions.measures import exact_ratio


@pytest.mark.parametrize(
    "num,den,scale,factor,expected",
    [
        (23, 80, 1, 100, 28.8),  # a double division gives 28.749999... and rounds down
        (1, 3, 1, 100, 33.3),
        (2, 3, 1, 100, 66.7),
        (-1, 6, 1, 100, -16.7),
        (-5, 2, 0, 1, -3.0),
        (5, 2, 0, 1, 3.0),
        (0, 7, 1, 100, 0.0),
        (7, 0, 1, 100, None),
        (None, 7, 1, 100, None),
        (14000, 25000, 1, 100, 56.0),
    ],
)
def test_exact_ratio(spark, num, den, scale, factor, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    (row,) = df.select(exact_ratio(F.col("n"), F.col("d"), scale, factor).alias("r")).collect()
    assert row.r == expected
