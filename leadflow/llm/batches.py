"""Run this library's Python functions on the batches of a DataFrame, on any cluster."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

import leadflow

_sent: set[str] = set()  # applications whose executors have the library


def _send_library(context: SparkContext) -> None:
    """Give the executors this library, once per application, so that it needn't be installed there."""
    if context.applicationId in _sent:
        return
    top = Path(leadflow.__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="leadflow-"), "leadflow.zip")
    with zipfile.ZipFile(path, "w") as package:
        for file in sorted(top.rglob("*.py")):
            package.write(file, file.relative_to(top.parent))
    context.addPyFile(path)
    _sent.add(context.applicationId)


def _give_back_memory() -> None:
    """Return freed memory to the system; Spark uses its Python workers again for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)``, with this library importable on the executors."""
    _send_library(df.sparkSession.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _give_back_memory()

    return df.mapInArrow(run, schema)
