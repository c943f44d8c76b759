"""Whiten embeddings with the covariance of their distinct vectors.

Components are first rounded to whole steps, so that vectors are equal or not without
doubt. Equal vectors are grouped. The covariance is a weighted one: each distinct vector
counts once, or as often as it occurs. Tasks centre their vectors by the exact mean and
multiply them as matrices; only sums of the size of the covariance matrix leave a task,
and these are added up in stages. Each distinct vector is whitened once, and the results
are joined back to all rows that have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_batches
from leadflow.llm.skew import join_skewed
from leadflow.session import checkpoint_root

STEPS = 64  # whole steps per unit
SHIFT = 1_000_000
COMPONENTS = 16
_KEY = ["k0", "k1"]
ADDERS = 32  # tasks that add up the sums of all others, before one task adds up theirs
_CELLS = 1 << 22  # vector entries that a task works on at once
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
_WHITE = "k0 long, k1 long, copies long, weight long, deviation long, whitened array<double>"


def _distinct(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, DataFrame]:
    """The usable rows with the hash of their rounded vector, and each distinct vector ``x`` with its ``copies``."""
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("entries"))
    usable = given.where("size(entries) > 0 AND forall(entries, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf'))")
    rows = usable.select("vec_id", F.transform("entries", lambda c: F.floor(c * STEPS).cast("long") + SHIFT).alias("x"))
    keyed = rows.select("*", F.xxhash64("x").alias("k0"), F.xxhash64(F.lit(1), "x").alias("k1"))
    return keyed.drop("x"), keyed.groupBy(*_KEY).agg(F.first("x").alias("x"), F.count("*").alias("copies")).checkpoint()


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch, each with its vectors as a matrix."""
    length = len(batch.column(column)[0]) if batch.num_rows else 1
    step = max(1, _CELLS // length)
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _total(rows: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part(vectors, weights)``, an array of a fixed size."""

    def packed(sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for one in sums:
            total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["sums", "dtype"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(part(x, some.column("weight").to_numpy()) for batch in batches for some, x in _matrices(batch, column))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(np.frombuffer(s.as_buffer(), t) for batch in batches for s, t in zip(batch.column(0), batch.column(1).to_pylist(), strict=True))

    schema = "sums binary, dtype string"
    sums = rows.select(column, "weight").transform(map_batches, multiply, schema)
    found = sums.repartition(ADDERS).transform(map_batches, add, schema).repartition(1).transform(map_batches, add, schema).first()
    return np.frombuffer(found["sums"], found["dtype"])


def _covariance(rows: DataFrame, column: str, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def part(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        y = centre(x)
        return (y * weights[:, None]).T @ y

    total = _total(rows, column, part)
    length = round(total.size**0.5)
    return total.reshape(length, length) / n


def _whiten(distinct: DataFrame, components: int) -> DataFrame:
    """The whitened form of distinct vectors of one length, with what is known of each component."""
    total = _total(distinct, "x", lambda x, weights: np.concatenate(([weights.sum()], weights @ x)))
    n, sums = int(total[0]), total[1:]
    whole, rest = sums // n, sums % n  # the mean is whole + rest / n; whole parts are subtracted as integers, without loss

    def centre(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    covariance = _covariance(distinct, "x", n, centre)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    # Variances within the rounding errors of the largest one are none.
    sound = values > max(values[0], 0) * len(sums) * np.finfo(float).eps
    scaled = axes / np.sqrt(np.where(sound, values, np.inf))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _matrices(batch, "x"):
                y = centre(x)
                white = y @ scaled
                fits = (y**2).sum(axis=1) * float(n) ** 2 < 2.0**62
                deviation = ((n * (x - whole) - rest) ** 2).sum(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), white.ravel())
                kept = [part.column(c) for c in ("k0", "k1", "copies", "weight")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(deviation, mask=~fits), lists], ["k0", "k1", "copies", "weight", "deviation", "whitened"]
                )

    white = distinct.select("k0", "k1", "copies", "weight", "x").transform(map_batches, run, _WHITE).checkpoint()
    mean = _total(white, "whitened", lambda w, weights: weights @ w) / n
    error = np.abs(_covariance(white, "whitened", n, lambda w: w - mean) - np.diag(sound.astype(float))).max()
    explained = np.where(sound, values, 0) / (np.trace(covariance) or 1)
    facts = [F.struct(F.lit(bool(s)).alias("sound"), F.lit(float(e)).alias("explained")) for s, e in zip(sound, explained, strict=True)]
    return white.select(
        *_KEY, "copies", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.array(*facts).alias("facts"), F.lit(float(error)).alias("identity_error")
    )


def whitened_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    weighted: bool = False,
) -> DataFrame:
    """Project every vector on the main components of all distinct ones, scaled to variance 1.

    A component ``c`` of a vector becomes the whole number ``x = floor(64 c) + 1000000``.
    The covariance counts each distinct ``x`` once or, if ``weighted``, once per row.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors counted), ``deviation`` (the sum over all dimensions of
    ``(n x - S)^2``, where ``S`` are the sums of the counted vectors; null if it doesn't
    fit a bigint), ``whitened``, ``explained`` (the component's part of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left out. Vectors
    of each length are treated as a table of their own. Null and repeated ids are kept and
    other columns ignored. A component without variance has a null ``whitened`` and counts
    nothing in ``identity_error``. An empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows, distinct = _distinct(vectors, id_col, vector_col)
    distinct = distinct.withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long"))
    lengths = [r["length"] for r in distinct.select(F.size("x").alias("length")).distinct().collect()]
    white = [_whiten(distinct.where(F.size("x") == length), components) for length in sorted(lengths)]
    if not white:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    found = join_skewed(rows, reduce(DataFrame.union, white), _KEY, "copies")
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.when(F.col("facts")[F.col("at")]["sound"], F.col("value")).alias("whitened"),
        F.col("facts")[F.col("at")]["explained"].alias("explained"),
        "identity_error",
    )
