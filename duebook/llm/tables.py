"""Corpus source tables and the holdout split excluded from model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    contract_column=None,
)
# Binary (0 or 1) labels for a subset of the documents.
LABELS = SourceTable(
    "labels",
    {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    contract_column=None,
)
# Benchmark questions and answers, which must be excluded from training data.
BENCHMARK = SourceTable(
    "benchmark", {"item_id": "bigint", "text": "string"}, contract_column=None
)
PAGES = SourceTable(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    contract_column=None,
)


def is_held_out() -> Column:
    """Return whether a document is in the 25% evaluation holdout. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null IDs and non-binary or conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(column).alias("lowest"), F.max(column).alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", F.col("lowest").cast("int").alias("label"))
    )
