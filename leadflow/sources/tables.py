"""Readers for the CRM tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schema import LEADS, RAW_LEADS, STAGE_HISTORY
from leadflow.sources.loaders import read_declared


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead snapshots as exported by the CRM, repeats and dirt included."""
    return _read(spark, tables_dir, "raw_leads")


def read_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage entry of a lead."""
    return _read(spark, tables_dir, "stage_history")


def read_lead_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per assignment of a lead to a sales rep."""
    return _read(spark, tables_dir, "lead_owners")


def read_lead_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per time a lead was marked lost, with the reason."""
    return _read(spark, tables_dir, "lead_losses")


def read_sales_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "sales_reps")


def read_lead_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "lead_sources")


def read_funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "funnel_stages")


def read_response_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "response_buckets")


def _read_files(spark: SparkSession, paths, schema, fmt: str | None) -> DataFrame:
    # Empty fields are NULL; a value that does not fit its declared type fails the query.
    df = read_declared(spark, paths, schema, fmt)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_leads(spark: SparkSession, paths, fmt: str | None = None, raw: bool = False) -> DataFrame:
    """Read lead files (CSV with a header, or Parquet) under the declared schema.

    ``raw=True`` reads the export layout (with ``exported_at``, without the derived
    band and calendar columns); otherwise the cleaned-leads layout.
    """
    return _read_files(spark, paths, RAW_LEADS if raw else LEADS, fmt)


def read_history_files(spark: SparkSession, paths, fmt: str | None = None) -> DataFrame:
    """Read stage-history files under the declared schema; a missing history_id column is NULL."""
    return _read_files(spark, paths, STAGE_HISTORY, fmt)
