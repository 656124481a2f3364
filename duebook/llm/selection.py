"""Bloom filter joins that select documents by key without shuffling every document's text.

The keys are hashed into a fixed-size Bloom filter, which is broadcast. Only rows that pass it go on
to the exact join. Beyond roughly ten million keys the filter saturates and this degrades to an
ordinary shuffle join. False positives never affect the result of the join.

`keys_df` has a single column. It is read twice, so it should be materialised or cheap to compute.
Use a struct if parts of the join key may be null: struct comparison treats null fields as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The maximum number of 64-bit words in the Bloom filter, stored one per row.
_BITMAP_WORDS = 1 << 19


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def bloom_prefilter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `key` is in `keys_df`, plus false positives; only the keys are shuffled."""
    return _join_bloom_filter(df, key, keys_df, "left_semi")


def semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `key` is in `keys_df`."""
    return _join_on_keys(bloom_prefilter(df, key, keys_df), key, keys_df, "left_semi")


def anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `key` is not in `keys_df`."""
    candidates_df = bloom_prefilter(df, key, keys_df)
    return _join_bloom_filter(df, key, keys_df, "left_anti").union(
        _join_on_keys(candidates_df, key, keys_df, "left_anti")
    )


def with_match_flag(
    df: DataFrame, key: Column, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether each row's `key` is in `keys_df`, which must be distinct."""
    candidates_df = _join_on_keys(
        bloom_prefilter(df, key, keys_df), key, keys_df, "left"
    )
    flagged_df = candidates_df.withColumn(flag_col, candidates_df[-1].isNotNull()).drop(
        candidates_df.columns[-1]
    )
    return (
        _join_bloom_filter(df, key, keys_df, "left_anti")
        .withColumn(flag_col, F.lit(False))
        .union(flagged_df)
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by the hash of `key`."""
    sample_hash = F.xxhash64(key, F.lit("sample"))
    row_count = max(df.count(), 1)
    # Downsample first so that each partition does not send `max_rows` rows to the global limit.
    return (
        df.filter(F.pmod(sample_hash, F.lit(row_count)) < 2 * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def _join_on_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    key_col = _unique_column_name(df, "wanted")
    return df.join(keys_df.toDF(key_col), key == F.col(key_col), how)


def _join_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    word_col = _unique_column_name(df, "word")
    bits_col = _unique_column_name(df, "bits")
    lookup_key = keys_df[0]
    bitmap_df = keys_df.groupBy(_bitmap_word_index(lookup_key).alias(word_col)).agg(
        F.bit_or(_bitmap_bit_mask(lookup_key)).alias(bits_col)
    )
    is_bit_set = (_bitmap_word_index(key) == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(_bitmap_bit_mask(key)) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, how)


def _bitmap_word_index(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))


def _bitmap_bit_mask(key: Column) -> Column:
    bit_index = F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
