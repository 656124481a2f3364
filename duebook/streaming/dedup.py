"""Deduplicate rows across micro-batches, however far apart the duplicates arrive.

Streaming state would grow without bound, so each batch is checked against the target table instead.
A duplicate has the same partition and sort keys as its original, so a batch is compared only with
the partitions it touches and, within those, only with rows that have nearby sort keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.joins import join_null_safe
from duebook.functions.spread import KeyPartitioner
from duebook.session import temporary_settings
from duebook.storage.batches import AppendTable
from duebook.storage.scratch import cached
from duebook.storage.tables import build_pushdown_filter

# A row with more duplicates than this is a hot key and is deduplicated early to avoid task skew.
FLOOD_COPIES = 100_000
# Number of most frequent rows in a batch to check for hot keys.
MAX_FREQUENT_ROWS = 1000


def append_unseen(table: AppendTable, rows: DataFrame, batch_id: int) -> None:
    """Deduplicate `rows` and append those not already written by an earlier batch."""
    columns = rows.columns
    layout_columns = (*table.partition_by, *table.sort_by)
    partitioner, reduced_df = _size_and_drop_hot_duplicates(rows)
    deduplicated_df = _deduplicate_by_sort(
        partitioner(reduced_df, *columns), layout_columns
    )
    if batch_id == 0:
        table.append(deduplicated_df, batch_id)
        return
    # Null-safe joins shuffle on derived keys, so their partition count must be set via config.
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(partitioner.tasks)}
        if partitioner.tasks
        else {}
    )
    with temporary_settings(rows.sparkSession, shuffle_settings), cached(
        deduplicated_df
    ):
        existing_df = table.read(before=batch_id)
        for column in layout_columns:
            existing_df = existing_df.filter(
                build_pushdown_filter(deduplicated_df.select(column).distinct())
            )
        # Semi-join first so that Spark can broadcast a small batch and avoid shuffling the table.
        duplicates_df = join_null_safe(
            existing_df.select(*columns), deduplicated_df, columns, "left_semi"
        )
        table.append(
            join_null_safe(deduplicated_df, duplicates_df, columns, "left_anti"),
            batch_id,
        )


def _size_and_drop_hot_duplicates(rows: DataFrame) -> tuple[KeyPartitioner, DataFrame]:
    """Return a partitioner sized for `rows`, and `rows` with hot keys deduplicated map-side.

    Hot keys are detected with a fixed-size top-k sketch. This affects performance, never results.
    """
    row_hash = F.xxhash64(*rows.columns)
    top_k = F.lit(MAX_FREQUENT_ROWS)
    sketch = F.call_function("approx_top_k", row_hash, top_k, top_k)
    row_count, frequent_items = rows.agg(F.count("*"), sketch).first()
    if hot_hashes := [
        item for item, frequency in frequent_items if frequency > FLOOD_COPIES
    ]:
        is_hot = row_hash.isin(hot_hashes)
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    return KeyPartitioner.for_count(rows.sparkSession, row_count), rows


def _deduplicate_by_sort(rows: DataFrame, layout_columns: Sequence[str]) -> DataFrame:
    """Deduplicate `rows` using the sort on `layout_columns` that the write requires anyway.

    Most rows are unique, so the hash aggregation in `distinct` would hold a second copy of them.
    """
    sort_columns = [
        *layout_columns,
        *(column for column in rows.columns if column not in layout_columns),
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*sort_columns).orderBy(F.lit(1))
    )
    return (
        rows.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")
    )
