"""Skew-tolerant operations on rows that have no unique id and any number of duplicates to keep."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.joins import join_along
from duebook.functions.spread import KeyPartitioner

# Duplicates are expanded in chunks of about this many rows, so a large group spans many tasks.
MAX_COPIES_PER_CHUNK = 10_000
# Maximum number of distinct rows of one join key that are packed into a single bundle.
MAX_ROWS_PER_BUNDLE = 100
# Rows with at most this many copies are partitioned without any special skew handling.
LOW_MULTIPLICITY_THRESHOLD = 10

# Repartitions packed chunks, given the expanded row count of the join product each belongs to.
PartitionStrategy = Callable[[DataFrame, Column], DataFrame]


def except_all_skewed(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the multiset difference of `left_df` and `right_df`, treating nulls as equal.

    Equivalent to `exceptAll`, but no single task has to produce all the duplicates of a row.
    """
    copy_count = F.col("_copies")
    chunk_offsets = F.sequence(F.lit(0), copy_count - 1, F.lit(MAX_COPIES_PER_CHUNK))
    chunk_size = F.least(copy_count - F.col("_piece"), F.lit(MAX_COPIES_PER_CHUNK))
    return (
        left_df.withColumn("_copies", F.lit(1))
        .unionByName(right_df.select(*left_df.columns, F.lit(-1).alias("_copies")))
        .groupBy(*left_df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(copy_count > 0)
        .withColumn("_piece", F.explode(chunk_offsets))
        .repartition(*left_df.columns, "_piece")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop("_copies", "_piece", "_copy")
    )


def deal_evenly(pieces: DataFrame, size: Column) -> DataFrame:
    """Repartition the chunks round-robin so that they are evenly distributed across tasks."""
    return pieces.repartition(_get_shuffle_partitions(pieces))


def partition_by_column(
    column: str, num_values: int, partitioner: KeyPartitioner
) -> PartitionStrategy:
    """Return a strategy that gives each task only a few of the `num_values` values of `column`.

    This limits the number of files each task writes when the output is partitioned by `column`.
    Chunks of large join products are still distributed across all tasks.
    """

    def repartition_with_salt(pieces: DataFrame, size: Column) -> DataFrame:
        num_partitions = max(partitioner.tasks or 1, _get_shuffle_partitions(pieces))
        # Use two salt buckets per partition to balance values with different row counts.
        buckets_per_value = ceil(2 * num_partitions / max(num_values, 1))
        row_hash = F.xxhash64(*pieces.columns)
        salt = F.when(size > LOW_MULTIPLICITY_THRESHOLD, row_hash).otherwise(
            F.pmod(row_hash, F.lit(buckets_per_value))
        )
        return pieces.repartition(num_partitions, column, salt)

    return repartition_with_salt


def partition_selected(predicate: Column, deal: PartitionStrategy) -> PartitionStrategy:
    """Return a strategy that shuffles only the chunks matching `predicate`, which must not be null.

    If the predicate tests a key shared by all inputs, Spark pushes it down to the scans and no row
    is joined twice.
    """

    def repartition_matching(pieces: DataFrame, size: Column) -> DataFrame:
        return pieces.filter(~predicate).unionByName(
            deal(pieces.filter(predicate), size)
        )

    return repartition_matching


def skew_join(
    df: DataFrame,
    on: Sequence[str],
    *sides: tuple[DataFrame, str],
    deal: PartitionStrategy = deal_evenly,
) -> DataFrame:
    """Join `df` with each side (`inner` or `left`), splitting a skewed key's output across tasks.

    A key's fan-out is the product of its row counts on all sides. Each side is joined as bundles of
    distinct rows with duplicate counts. The product is then split into chunks, which are
    repartitioned before they are exploded. No prior scan for skewed keys is needed. The partition
    count is fixed, because Spark would otherwise coalesce chunks that are small until exploded.
    The join keys work as in `join_along`.
    """
    bundle_cols = [f"_side_{i}" for i in range(len(sides))]
    packed_df = df
    for name, (side, how) in zip(bundle_cols, sides):
        packed_df = join_along(packed_df, _bundle_rows_by_key(side, on, name), on, how)
    fan_out = prod(F.coalesce(F.col(name).size, F.lit(1)) for name in bundle_cols)
    num_chunks = F.col("_pieces")
    chunk_index = F.col("_piece")
    chunked_df = (
        packed_df.withColumn("_pieces", F.ceil(fan_out / MAX_COPIES_PER_CHUNK))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .transform(deal, fan_out)
    )
    for name in bundle_cols:
        chunked_df = chunked_df.withColumn(name, F.explode_outer(F.col(name).rows))
    copy_count = prod(
        F.coalesce(F.col(name)["_copies"], F.lit(1)) for name in bundle_cols
    )
    copies_in_chunk = F.call_function("div", copy_count + chunk_index, num_chunks).cast(
        "int"
    )
    side_cols = (
        f"{name}.{column}"
        for name, (side, _) in zip(bundle_cols, sides)
        for column in _non_key_columns(side, on)
    )
    exploded_df = chunked_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), copies_in_chunk))
    )
    return exploded_df.selectExpr(*df.columns, *side_cols)


def _bundle_rows_by_key(df: DataFrame, on: Sequence[str], bundle_col: str) -> DataFrame:
    """Pack each key into bundles of distinct `rows` with duplicate counts, summed in `size`."""
    row_number = F.row_number().over(
        Window.partitionBy(*on).orderBy(*_non_key_columns(df, on))
    )
    rows = F.collect_list(F.struct(*_non_key_columns(df, on), "_copies")).alias("rows")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_bundle", F.ceil(row_number / MAX_ROWS_PER_BUNDLE))
        .groupBy(*on, "_bundle")
        .agg(F.struct(rows, F.sum("_copies").alias("size")).alias(bundle_col))
        .drop("_bundle")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _non_key_columns(df: DataFrame, on: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in on]
