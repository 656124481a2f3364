"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from duebook.llm.words import SLICE_BYTES, map_slices, iter_slice_bounds

Result = TypeVar("Result")

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
# Share one allocator between Arrow and NumPy so each can reuse memory freed by the other. Pin the
# glibc thresholds, which otherwise grow dynamically and cause large freed blocks to be retained.
_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(8 << 20),
}


def configure_workers(spark: SparkSession) -> None:
    """Add the driver's package root to the workers' `PYTHONPATH` and limit their memory usage.

    Arrow batches are copied several times in transit, so Spark's default batch size costs each
    executor hundreds of megabytes of off-heap memory. Batch size and allocator settings already
    configured on the session are preserved.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES)
    environment = spark.sparkContext.environment
    environment.update(_ALLOCATOR_ENV | environment)
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _PACKAGE_ROOT]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def apply_to_text(
    spark: SparkSession, model: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `model` to the `text` column as an Arrow UDF, one slice at a time.

    The model is broadcast, so its size must be bounded. Each worker reuses its copy across tasks,
    including any state the model has built or cached.
    """
    configure_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            map_slices(broadcast_model.value, texts) for texts in batches
        )

    return F.arrow_udf(apply_model, from_arrow_type(return_type))("text")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each size-bounded slice of `df`, which must have a `text` column."""
    return map_batches(df, lambda batches: map(func, iter_text_slices(batches)), schema)


def release_memory_after(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused memory to the operating system.

    Workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that contain a bounded amount of `text`."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_slice_bounds(batch["text"])
    )
