"""Helpers for session catalog tables, which dashboards query by name."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.storage import files
from duebook.storage.scratch import create_scratch_folder

# Pass `catalog:<database>` in place of a data directory to use a catalog database.
CATALOG_PREFIX = "catalog:"


def parse_database_name(location: str | None) -> str | None:
    """Return the database name from a `catalog:<database>` location, or None for a folder."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if str(location).startswith(CATALOG_PREFIX)
        else None
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database located in a scratch folder and return its name."""
    database = f"duebook_trial_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{create_scratch_folder(spark)}'")
    return database


def register_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Register the Parquet table at `path` and its current partitions as `table_name`."""
    spark.catalog.createTable(table_name, path, "parquet")
    if files.list_partition_values(spark, path, "report_date"):
        spark.catalog.recoverPartitions(table_name)


def overwrite_table(df: DataFrame, table_name: str) -> None:
    """Overwrite `table_name` with `df`, creating the table if it does not exist."""
    df.limit(0).write.mode("ignore").saveAsTable(table_name)
    df.write.insertInto(table_name, overwrite=True)


def overwrite_month_partition(
    df: DataFrame, table_name: str, month_end: date
) -> DataFrame:
    """Overwrite one `report_date` partition of `table_name` with `df` and read it back."""
    spark = df.sparkSession
    empty_df = df.withColumn("report_date", F.lit(month_end)).limit(0)
    empty_df.write.mode("ignore").partitionBy("report_date").saveAsTable(table_name)
    partition_spec = f"PARTITION (report_date = DATE '{month_end}')"
    spark.sql(
        f"INSERT OVERWRITE {table_name} {partition_spec} BY NAME SELECT * FROM {{rows}}",
        rows=df,
    )
    return spark.table(table_name).filter(F.col("report_date") == month_end)
