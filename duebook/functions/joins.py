"""Union and join helpers, including null-safe and co-partitioned joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_along(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that only needs both sides partitioned by the first join key.

    The remaining keys use range predicates, because equality predicates would make Spark reshuffle
    both sides. They are compared within each group of the first key, so they should have low
    cardinality per group, such as the months of a contract.
    """
    right_keys = {key: f"_right_{key}" for key in on}
    (left_key, right_key), *other_keys = (
        (F.col(lhs), F.col(rhs)) for lhs, rhs in right_keys.items()
    )
    conditions = [
        left_key == right_key,
        *(lhs.between(rhs, rhs) for lhs, rhs in other_keys),
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
