"""Conversion propensity: a logistic model of converting from source, response time and month.

Features are source and creation month, hashed to columns of a vector of fixed size,
plus the log of response hours (with a flag for unknown hours). Hashing needs no list of
the sources, of which free text may hold any number. The model is fitted with Spark ML's distributed
logistic regression on a deterministic hash split of the leads (about 80% for
fitting); every lead is then scored. The held-out leads let a caller measure how
well the score ranks converters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

HOLDOUT_BUCKETS = 5  # one bucket of five is held out
HASHED_FEATURES = 1 << 12


def propensity_features(leads: DataFrame) -> DataFrame:
    """Model inputs per lead: label, source, month and response-time features, and the split."""
    hours = F.col("response_hours").cast("double")
    return leads.select(
        "lead_id",
        "lead_source",
        "response_hours",
        "month_num",
        F.when(F.col("converted") == "Yes", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.col("lead_source"), F.lit("(none)")).alias("_source"),
        F.coalesce(F.col("month_num").cast("string"), F.lit("(none)")).alias("_month"),
        F.log1p(F.greatest(F.coalesce(hours, F.lit(0.0)), F.lit(0.0))).alias("_log_hours"),
        F.col("response_hours").isNull().cast("double").alias("_no_hours"),
        (F.pmod(F.xxhash64("lead_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )


def conversion_propensity(leads: DataFrame, max_iter: int = 50) -> DataFrame:
    """Every cleaned lead with its converted flag, modelled propensity and split membership."""
    data = propensity_features(leads)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=["_source", "_month"], outputCol="_labels", numFeatures=HASHED_FEATURES),
            VectorAssembler(inputCols=["_labels", "_log_hours", "_no_hours"], outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=0.001, labelCol="label"),
        ]
    )
    train = data.where(~F.col("held_out")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(data)
    return scored.select(
        "lead_id",
        "lead_source",
        "response_hours",
        "month_num",
        F.col("label").cast("int").alias("converted_flag"),
        vector_to_array("probability")[1].alias("propensity"),
        "held_out",
    )
