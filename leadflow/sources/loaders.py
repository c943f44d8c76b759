"""Loading export files under the declared schema, with validation and quarantine.

CSV fields are read as text, so that no value is lost to a failed conversion
before it is judged; Parquet columns already stored with the declared type are
used as they are. Each row is typed with ``try_cast`` where needed and checked
against the rules in a fixed order; the first failed rule is its quarantine
reason. Accepted rows are written as a Parquet table, rejected rows
(all fields as text plus the reason) as a second one. Both writes replace their
previous contents, so a rerun over the same files gives the same two tables.
"""

from __future__ import annotations

import csv
import posixpath
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.operators.ranking import global_rank
from leadflow.schema import (
    CONVERTED_VALUES,
    FUNNEL_STAGES,
    MAX_LEAD_ID,
    MAX_LEAD_SOURCE,
    MAX_STAGE,
    RAW_LEADS,
    STAGE_HISTORY,
)


@dataclass(frozen=True)
class LoadResult:
    """Where a load wrote its accepted and quarantined rows."""

    accepted_path: str
    quarantine_path: str


def _detect_format(paths: list[str]) -> str:
    return "csv" if all(p.lower().rstrip("/").endswith(".csv") for p in paths) else "parquet"


SURPLUS = "_surplus"
HEADER_READERS = 16  # files whose first line is read at the same time
_QUOTED = '"(?:[^"]|"")*"'


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; names that are empty or repeated match nothing."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        data = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(data, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    names = next(csv.reader([line.lstrip("\ufeff")]), [])
    counts = Counter(name.lower() for name in names)
    return tuple(name if name and counts[name.lower()] == 1 else f"_c{k}" for k, name in enumerate(names))


def _read_csv(spark: SparkSession, paths: list[str], multi_line: bool) -> DataFrame:
    """Every CSV file by its own header, all fields as text; ``_surplus`` holds the text of rows with more fields.

    The first lines are read without a Spark job, and files with equal headers are then
    read together, so the number of jobs doesn't grow with the number of files.
    """
    files = sorted(spark.read.text(paths).inputFiles())
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        by_header.setdefault(header, []).append(file)
    reader = spark.read.options(
        header=True, quote='"', escape='"', multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord=SURPLUS, enforceSchema=True
    )
    parts = []
    for header, same in by_header.items():
        rows = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in (*header, SURPLUS)])).csv(same)
        # Spark gives the text of every row with another number of fields; those with fewer just end in NULLs.
        bare = F.regexp_replace(SURPLUS, _QUOTED, "")
        fields = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
        parts.append(rows.withColumn(SURPLUS, F.when(fields > len(header), F.col(SURPLUS))))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_declared(
    spark: SparkSession, paths, schema: T.StructType, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV (with header, every field as text) or Parquet files, keeping the declared columns.

    Files may have different columns, in any order; columns of the schema that a file
    lacks are NULL there. Parquet columns keep their stored types. Set ``multi_line`` for
    CSV files with line breaks inside quotes; Spark then reads each file in one task.
    ``_surplus`` is the whole text of a CSV row that has more fields than its header, else NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    fmt = fmt or _detect_format(paths)
    if fmt == "csv":
        df = _read_csv(spark, paths, multi_line)
    else:
        df = spark.read.option("mergeSchema", True).parquet(*paths)
    present = set(df.columns)
    names = [*schema.fieldNames(), SURPLUS]
    return df.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in names])


def read_typed(spark: SparkSession, paths, schema: T.StructType, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """All rows of the files under the declared types; a value that doesn't convert is NULL."""
    df = read_declared(spark, paths, schema, fmt, multi_line)
    return df.select(
        *[
            F.col(f.name) if df.schema[f.name].dataType == f.dataType
            else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _conversions(df: DataFrame, schema: T.StructType) -> tuple[list[Column], list[tuple[str, Column]]]:
    """Typed columns ``_t_<name>`` and the type rules.

    A column already stored with its declared type is used as is; any other is
    converted from its text with ``try_cast``. A non-NULL value fails its type rule
    when it does not convert, or (for decimals) converts only by rounding.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    typed, rules = [], []
    for f in schema.fields:
        if stored[f.name] == f.dataType:
            typed.append(F.col(f.name).alias(f"_t_{f.name}"))
            continue
        text = F.col(f.name).cast("string")
        converted = F.expr(f"try_cast(cast(`{f.name}` AS string) AS {f.dataType.simpleString()})")
        typed.append(converted.alias(f"_t_{f.name}"))
        failed = converted.isNull()
        if isinstance(f.dataType, T.DecimalType):
            exact = F.expr(f"try_cast(cast(`{f.name}` AS string) AS decimal(38,18))")
            failed = failed | exact.isNull() | (exact != converted)
        rules.append((f"{f.name}_type", text.isNotNull() & failed))
    return typed, rules


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason if reason is not None else F.lit(None).cast("string")


def _classify(df: DataFrame, schema: T.StructType, rules: list[tuple[str, Column]]) -> DataFrame:
    typed, type_rules = _conversions(df, schema)
    return df.select("*", *typed).withColumn("reason", _first_failure(rules + type_rules))


def _quarantine(classified: DataFrame, schema: T.StructType) -> DataFrame:
    """Rejected rows with every field as text, the first failed rule, and the whole text of rows with surplus fields."""
    return classified.where(F.col("reason").isNotNull()).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in schema.fields], "reason", F.col(SURPLUS).alias("whole_row")
    )


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def lead_rules() -> list[tuple[str, Column]]:
    """The row rules of the lead export, in the order they are reported."""
    length = F.char_length
    return [
        ("surplus_field", F.col(SURPLUS).isNotNull()),
        ("lead_id_not_null", F.col("lead_id").isNull()),
        ("lead_id_max_10", length("lead_id") > MAX_LEAD_ID),
        ("lead_source_not_null", F.col("lead_source").isNull()),
        ("lead_source_max_50", length("lead_source") > MAX_LEAD_SOURCE),
        ("date_created_not_null", F.col("date_created").isNull()),
        ("sales_stage_max_30", length("sales_stage") > MAX_STAGE),
        ("converted_enum", ~F.coalesce(F.col("converted").isin(*CONVERTED_VALUES), F.lit(False))),
    ]


def history_rules() -> list[tuple[str, Column]]:
    """The row rules of the stage history, in the order they are reported."""
    length = F.char_length
    as_number = F.expr("try_cast(stage_order AS bigint)")
    return [
        ("surplus_field", F.col(SURPLUS).isNotNull()),
        ("lead_id_not_null", F.col("lead_id").isNull()),
        ("stage_not_null", F.col("stage").isNull()),
        ("stage_order_not_null", F.col("stage_order").isNull()),
        ("entry_date_not_null", F.col("entry_date").isNull()),
        ("lead_id_max_10", length("lead_id") > MAX_LEAD_ID),
        ("stage_max_30", length("stage") > MAX_STAGE),
        ("stage_order_range", (as_number < 1) | (as_number > len(FUNNEL_STAGES))),
    ]


def load_raw_leads(
    spark: SparkSession, paths, out_dir: str, fmt: str | None = None, multi_line: bool = False
) -> LoadResult:
    """Validate lead export files; write distinct accepted rows and the quarantine."""
    classified = _classify(read_declared(spark, paths, RAW_LEADS, fmt, multi_line), RAW_LEADS, lead_rules())
    accepted = classified.where(F.col("reason").isNull()).select(
        *[F.col(f"_t_{f.name}").alias(f.name) for f in RAW_LEADS.fields]
    ).distinct()
    quarantine = _quarantine(classified, RAW_LEADS)
    result = LoadResult(posixpath.join(out_dir, "raw_leads"), posixpath.join(out_dir, "raw_leads_quarantine"))
    _write(accepted, result.accepted_path)
    _write(quarantine, result.quarantine_path)
    return result


def load_stage_history(
    spark: SparkSession, paths, out_dir: str, fmt: str | None = None, multi_line: bool = False
) -> LoadResult:
    """Validate stage-history files; write accepted rows (ids filled where missing) and the quarantine."""
    source = read_declared(spark, paths, STAGE_HISTORY, fmt, multi_line)
    classified = _classify(source, STAGE_HISTORY, history_rules())
    accepted = classified.where(F.col("reason").isNull()).select(
        *[F.col(f"_t_{f.name}").alias(f.name) for f in STAGE_HISTORY.fields]
    )
    quarantine = _quarantine(classified, STAGE_HISTORY)
    result = LoadResult(
        posixpath.join(out_dir, "stage_history"), posixpath.join(out_dir, "stage_history_quarantine")
    )
    with_ids = accepted.where(F.col("history_id").isNotNull())
    without_ids = accepted.where(F.col("history_id").isNull())
    # A NULL test on the stored column is answered from Parquet statistics for most files.
    if not source.where(F.col("history_id").isNull()).isEmpty():
        # Rows without an id get max(existing id) + their rank in a content order, which is
        # the same on every rerun; identical rows are interchangeable.
        base = with_ids.agg(F.coalesce(F.max("history_id"), F.lit(0)).alias("_base"))
        content = ["lead_id", "stage_order", "entry_date", "recorded_at", "stage"]
        ranked = global_rank(without_ids, content, "_rank").withColumn("_k", F.lit(1)).join(
            F.broadcast(base.withColumn("_k", F.lit(1))), "_k"
        )
        filled = ranked.select(
            (F.col("_base") + F.col("_rank")).cast("long").alias("history_id"),
            *[c for c in STAGE_HISTORY.fieldNames() if c != "history_id"],
        )
        accepted = with_ids.unionByName(filled)
    _write(accepted, result.accepted_path)
    _write(quarantine, result.quarantine_path)
    return result
