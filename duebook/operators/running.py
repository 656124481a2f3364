"""Running sums and maxima over skewed groups that may be too large for one task.

A plain window sorts each group in a single task. Here each group is split into blocks along its
sort order. Every block is windowed independently, and a second window over one summary row per
block supplies the carry-over from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_ROWS = 10_000
# Any key outside the 10,000 most frequent holds less than 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000


def find_skewed_keys(
    df: DataFrame, key: str, small_group_rows: int = SMALL_GROUP_ROWS
) -> list:
    """Return the `key` values with groups worth splitting. They affect performance, not results."""
    large_groups = df.groupBy(key).count().filter(F.col("count") > small_group_rows)
    return [
        row[key] for row in large_groups.orderBy(F.desc("count")).take(MAX_SKEWED_KEYS)
    ]


def with_preceding_aggregates(
    df: DataFrame,
    *,
    per: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` over each group's preceding rows, excluding the current row.

    Args:
        per: The columns to partition by; they must not be null.
        order: The sort order within a group.
        block: An expression that is non-decreasing along `order` and has low cardinality per group.
            Pass None if all groups are known to be small, so that only one window is needed.
        sums: Output column names mapped to the expressions to sum; zero for the first row.
        maxima: Output column names mapped to the expressions to take the maximum of; null for the
            first row.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)

    def build_window_columns(*partition_columns: str) -> dict[str, Column]:
        window = preceding_frame.partitionBy(*partition_columns).orderBy(*order)
        return {
            name: agg_func(value).over(window)
            for name, (agg_func, value) in aggregates.items()
        }

    if block is None:
        windowed_df = df.withColumns(build_window_columns(*per))
        return windowed_df.withColumns({name: F.zeroifnull(name) for name in sums})

    blocked_df = df.withColumn("_block", block)
    block_window = preceding_frame.partitionBy(*per).orderBy("_block")
    carry_columns = (
        agg_func(name).over(block_window).alias(name)
        for name, (agg_func, _) in aggregates.items()
    )
    carry_df = (
        blocked_df.groupBy(*per, "_block")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .select(*per, "_block", F.struct(*carry_columns).alias("_carry"))
    )
    carry = F.col("_carry")
    return (
        # Force a shuffle: input already partitioned by group would keep each group in one task.
        blocked_df.repartition(*per, "_block")
        .withColumns(build_window_columns(*per, "_block"))
        .join(carry_df, [*per, "_block"])
        .select(
            *df.columns,
            *(
                (F.zeroifnull(name) + F.zeroifnull(carry[name])).alias(name)
                for name in sums
            ),
            *(F.greatest(name, carry[name]).alias(name) for name in maxima),
        )
    )
