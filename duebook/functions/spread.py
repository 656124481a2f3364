"""Repartitioning that scales the partition count with input size to bound per-task memory."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# A task can sort or aggregate this many narrow rows in a few tens of megabytes.
TASK_ROWS = 500_000


@dataclass(frozen=True)
class KeyPartitioner:
    """Hash-partitions rows by key into `tasks` partitions.

    Co-partitioned DataFrames can be joined without another shuffle. Adaptive query execution
    coalesces partitions but does not add any, so a fixed session-level count would make partitions
    grow with the input. `tasks` is None when the input is small enough for Spark's default.
    """

    tasks: int | None

    @classmethod
    def sized_for(cls, rows: DataFrame, weight: int = 1) -> KeyPartitioner:
        """Create a partitioner sized for `rows`, counting each row as `weight` narrow rows.

        This triggers a count on batch input, so `rows` must be cheap to count.
        """
        if rows.isStreaming:
            return cls(None)
        return cls.for_count(rows.sparkSession, rows.count() * weight)

    @classmethod
    def for_count(cls, spark: SparkSession, count: int) -> KeyPartitioner:
        """Create a partitioner sized for `count` narrow rows."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = ceil(count / TASK_ROWS)
        is_small = num_tasks <= min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        )
        return cls(None if is_small else max(num_tasks, shuffle_partitions))

    def __call__(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        return (
            rows.repartition(self.tasks, *keys)
            if self.tasks
            else rows.repartition(*keys)
        )
