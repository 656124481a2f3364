"""Helpers for plain Parquet tables that are overwritten in full or by month partition."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.storage import files

_log = logging.getLogger(__name__)

# Spark adds this file to a folder once the whole write has been committed.
SUCCESS_MARKER = "_SUCCESS"
# Maximum number of keys to push down as an IN filter. Above this, the table is scanned in full.
LOOKED_UP_KEYS = 1000
# Load and count a table under these settings to get its row count from the Parquet footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path` with its columns in `schema` order, regardless of partitioning."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser detect that and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def collected(rows: DataFrame) -> DataFrame:
    """Collect `rows` to the driver and return them as a DataFrame of literals.

    Use only for small results whose row count is bounded by the calendar.
    """
    spark = rows.sparkSession
    value_tuples = []
    params = {}
    for index, row in enumerate(rows.collect()):
        placeholders = (
            f"CAST(:{name}_{index} AS {dtype})" for name, dtype in rows.dtypes
        )
        value_tuples.append(f"({', '.join(placeholders)})")
        params |= {f"{name}_{index}": value for name, value in row.asDict().items()}
    if not value_tuples:
        return create_empty_df(spark, rows.schema)
    return spark.sql(f"VALUES {', '.join(value_tuples)}", params).toDF(*rows.columns)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at `path` with `rows`."""
    _log.info("writing %s", path)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, replacing them once all are written."""
    _log.info("writing partitions of %s", path)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    write_table(rows, path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a `write_table` to `path` was committed. Partial writes return False."""
    return files.is_file(spark, files.join(path, SUCCESS_MARKER))


def materialise_once(rows: DataFrame, path: str) -> DataFrame:
    """Like `store`, but skip the write if an earlier run already committed the table."""
    if is_complete(rows.sparkSession, path):
        _log.info("keeping %s from an earlier run", path)
    else:
        write_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def collect_report_dates(rows: DataFrame) -> list[date]:
    """Return the sorted distinct report dates in `rows`, which are few enough to collect safely."""
    return sorted(
        row.report_date for row in rows.select("report_date").distinct().collect()
    )


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter matching a superset of the distinct keys in `keys_df`.

    If there are few keys, only row groups and pages whose min/max range includes one are read.
    """
    key_rows = keys_df.take(LOOKED_UP_KEYS + 1)
    condition = F.lit(True)
    for column in keys_df.columns if len(key_rows) <= LOOKED_UP_KEYS else ():
        values = {row[column] for row in key_rows}
        in_values = F.col(column).isin(list(values - {None}))
        condition &= (
            (in_values | F.col(column).isNull()) if None in values else in_values
        )
    return condition


def store_months(rows: DataFrame, path: str, months: Collection[date]) -> DataFrame:
    """Overwrite the `report_date` partitions for `months` and read them back.

    Other partitions are untouched, and the old rows stay readable until the new ones are committed.
    """
    spark = rows.sparkSession
    in_months = F.col("report_date").isin(*months)
    existing_months = set(
        files.list_partition_values(spark, path, "report_date")
    ) & set(map(str, months))
    folders = [files.join(path, f"report_date={month}") for month in existing_months]
    old_files = {folder: files.list_names(spark, folder) for folder in folders}
    write_partitions(rows.filter(in_months), path, ["report_date"])
    # Dynamic partition overwrite skips months that no longer have rows, so clear those explicitly.
    for folder, file_names in old_files.items():
        if files.list_names(spark, folder) == file_names:
            write_table(create_empty_df(spark, rows.drop("report_date").schema), folder)
    return read_table(spark, path, rows.schema).filter(in_months)
