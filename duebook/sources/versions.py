"""Detect which months of a source table have changed, without scanning the unchanged ones."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from duebook.sources.tables import SourceTable
from duebook.storage import files

_MONTH_PARTITION_PATTERN = re.compile(r"/report_date=(\d{4}-\d\d-\d\d)/")


def get_month_fingerprints(
    spark: SparkSession,
    table: SourceTable,
    data_dir: str,
    cached_months: dict[str, list[str]],
) -> tuple[dict[str, str], dict[str, list[str]]]:
    """Return a fingerprint of each report date's files, and `cached_months` for the next call.

    Files in a month partition are never opened. Unpartitioned files are scanned once for their
    report dates, which are then cached by file fingerprint. Adding rows to one large file therefore
    marks all of its months as changed.
    """
    data_files = files.list_data_files(spark, table.path(data_dir))
    unpartitioned = {
        files.compute_fingerprint([f]): f.path
        for f in data_files
        if not _MONTH_PARTITION_PATTERN.search(f.path)
    }
    months_by_path = _read_report_dates_by_file(
        spark,
        table,
        [path for key, path in unpartitioned.items() if key not in cached_months],
    )
    months_by_fingerprint = {
        key: cached_months.get(key, months_by_path.get(path, []))
        for key, path in unpartitioned.items()
    }
    files_by_month = defaultdict(list)
    for file in data_files:
        for month in (
            _MONTH_PARTITION_PATTERN.findall(file.path)[-1:]
            or months_by_fingerprint[files.compute_fingerprint([file])]
        ):
            files_by_month[month].append(file)
    return {
        month: files.compute_fingerprint(month_files)
        for month, month_files in files_by_month.items()
    }, months_by_fingerprint


def _read_report_dates_by_file(
    spark: SparkSession, table: SourceTable, paths: list[str]
) -> dict[str, list]:
    if not paths:
        return {}
    df = spark.read.schema(table.schema).parquet(*paths)
    dates_df = df.select(
        "_metadata.file_path", F.col("report_date").cast("string")
    ).distinct()
    dates_by_file_df = dates_df.groupBy("file_path").agg(F.collect_list("report_date"))
    return {
        unquote(path): sorted(months) for path, months in dates_by_file_df.collect()
    }
