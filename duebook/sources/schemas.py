"""Validate that every source file has the declared columns and types; extra columns are allowed.

A successful read is not enough, because the Parquet reader fills missing columns with nulls. Nor
is checking the merged schema, where one valid file masks columns missing from the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from duebook.functions.joins import union_all
from duebook.sources.tables import REPORT_SOURCES, SourceError, SourceTable
from duebook.storage import files
from duebook.storage.named import parse_database_name

# Per-type sentinels, lower than any real value, used as the read default for a missing column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "decimal(12,2)": "-9999999999.99BD",
    "string": r"'\u0001missing'",
    "date": "DATE '1600-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-01-01 00:00:00'",
}


def validate_report_schemas(
    spark: SparkSession, data_dir: str, trusted_fingerprints: Collection[str] = ()
) -> list[str]:
    """Validate the report's sources, raising one `SourceError` that names a bad file per source.

    Returns the fingerprints of the valid folders. Folders in `trusted_fingerprints` are not read.
    """
    errors, valid_fingerprints = [], []
    for table in REPORT_SOURCES:
        if not table.exists(spark, data_dir):
            errors.append(f"{table.name} is missing")
        elif database := parse_database_name(data_dir):
            errors += _describe_schema_mismatches(
                table, spark.table(f"{database}.{table.name}"), database
            )
        elif files.is_file(spark, path := table.path(data_dir)):
            errors += _find_merged_schema_errors(spark, table, [path])
        elif paths_by_fingerprint := _list_files_by_folder(spark, path):
            valid_fingerprints += paths_by_fingerprint
            paths = [
                file
                for fingerprint, file_paths in paths_by_fingerprint.items()
                if fingerprint not in trusted_fingerprints
                for file in file_paths
            ]
            errors += (
                _find_folder_schema_errors(spark, table, path, paths) if paths else []
            )
        else:
            errors.append(f"{table.name} has no files")
    if errors:
        raise SourceError("; ".join(errors))
    return valid_fingerprints


def _list_files_by_folder(spark: SparkSession, base_path: str) -> dict[str, list[str]]:
    """Return the data file paths in each folder under `base_path`, keyed by folder fingerprint."""
    files_by_folder = defaultdict(list)
    for file in files.list_data_files(spark, base_path):
        files_by_folder[file.path.rpartition("/")[0]].append(file)
    return {
        files.compute_fingerprint(data_files): [file.path for file in data_files]
        for data_files in files_by_folder.values()
    }


def _find_folder_schema_errors(
    spark: SparkSession, table: SourceTable, base_path: str, paths: list[str]
) -> list[str]:
    """Return the schema errors of one invalid file, if any. Executors read footers in parallel."""
    if _find_merged_schema_errors(spark, table, paths, base_path):
        # A type mismatch fails any schema merge that includes it, so bisect to find an invalid file.
        while len(paths) > 1:
            first_half = paths[: len(paths) // 2]
            second_half = paths[len(paths) // 2 :]
            paths = (
                first_half
                if _find_merged_schema_errors(spark, table, first_half, base_path)
                else second_half
            )
    else:
        paths = (
            _find_files_missing_columns(spark, table, base_path, paths)
            if len(paths) > 1
            else []
        )
    return next(
        filter(
            None,
            (
                _find_merged_schema_errors(spark, table, [path], base_path)
                for path in paths
            ),
        ),
        [],
    )


def _find_files_missing_columns(
    spark: SparkSession, table: SourceTable, base_path: str, paths: list[str]
) -> list[str]:
    """Return the files in which any column reads as its missing-column sentinel.

    When a column is present, Parquet statistics exclude the sentinel and no rows are read. Spark
    cannot push down predicates on timestamps or those combined with a partition column, so these
    columns are scanned separately.
    """
    fields = (
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
        )
        for field, dtype in zip(
            StructType.fromDDL(table.schema), table.columns.values()
        )
    )
    df = (
        spark.read.schema(StructType(list(fields)))
        .option("basePath", base_path)
        .parquet(*paths)
    )
    predicates_by_scan = defaultdict(list)
    for column, dtype in table.columns.items():
        scan_key = (dtype == "timestamp_ntz", column == "report_date")
        predicates_by_scan[scan_key].append(
            f"{column} = {_MISSING_COLUMN_SENTINELS[dtype]}"
        )
    scans = (
        df.filter(" OR ".join(predicates)).select("_metadata.file_path")
        for predicates in predicates_by_scan.values()
    )
    return sorted(
        unquote(row.file_path) for row in union_all(scans).distinct().collect()
    )


def _find_merged_schema_errors(
    spark: SparkSession,
    table: SourceTable,
    paths: list[str],
    base_path: str | None = None,
) -> list[str]:
    reader = spark.read.option("mergeSchema", True)
    try:
        df = (reader.option("basePath", base_path) if base_path else reader).parquet(
            *paths
        )
    except (PySparkException, Py4JJavaError):
        return [f"{table.name} cannot be read from {paths[0]}"]
    return _describe_schema_mismatches(table, df, paths[0])


def _describe_schema_mismatches(
    table: SourceTable, df: DataFrame, location: str
) -> list[str]:
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    return [
        f"{table.name}.{column} in {location} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in table.columns.items()
        if actual_types.get(column) != dtype
    ]
