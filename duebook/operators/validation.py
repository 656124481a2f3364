"""Data quality checks for source rows that the report would silently drop or be distorted by."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.joins import union_all
from duebook.functions.terms import payment_day
from duebook.sources import ACTIVITY_LOG, CONTRACT_BASE, DAILY_TRANSACTIONS, SourceTable
from duebook.storage.scratch import materialise

Sources = Mapping[SourceTable, DataFrame]

# The labels that the report rules match exactly, by column. Other spellings do not match.
_CANONICAL_LABELS = {
    "status": (labels.PAID_OFF,),
    "new_active_status": (labels.ACTIVE, labels.LOST),
    "tenure": (labels.OUTRIGHT_PLAN,),
    "payment_classification": labels.REPAYMENT_CLASSES,
}


def _is_noncanonical_label(column: str) -> Column:
    """Check whether a label differs from a canonical one only in ASCII case or surrounding spaces."""
    canonical_labels = _CANONICAL_LABELS[column]
    pattern = rf"(?i)\A *({'|'.join(map(re.escape, canonical_labels))}) *\z"
    return ~F.col(column).isin(*canonical_labels) & F.col(column).rlike(pattern)


def _checks(table: SourceTable) -> dict[str, Column]:
    """Map each of the table's checks to the number of a distinct row's `copies` that fail it."""
    conditions = {"null_contract": F.col(table.contract_column).isNull()}
    if table is not CONTRACT_BASE:
        conditions["unknown_contract"] = F.col("unknown_number").isNotNull()
    if table is ACTIVITY_LOG:
        conditions["overpaid"] = F.col("paidperiod") > F.col("ltoperiod")
        conditions["created_after_report"] = F.col("created_date") > F.col(
            "report_date"
        )
    if table is DAILY_TRANSACTIONS:
        conditions["incomplete"] = (
            F.col("payment_date").isNull() | F.col("amount").isNull()
        )
        conditions["other_month"] = F.last_day(payment_day()) != F.last_day(
            "report_date"
        )
    if label_columns := [
        column for column in _CANONICAL_LABELS if column in table.columns
    ]:
        conditions["label_spelling"] = F.greatest(
            F.lit(False), *map(_is_noncanonical_label, label_columns)
        )
    row_count = F.col("copies")
    failure_counts = {
        name: F.when(condition, row_count) for name, condition in conditions.items()
    }
    return failure_counts | {"repeated_row": row_count - 1}


def find_failing_rows(sources: Sources) -> DataFrame:
    """Return each distinct row as JSON, once per failed check, with its `failed` row count."""
    contract_numbers = union_all(
        df.select(F.col(table.contract_column).alias("unknown_number")).withColumn(
            "registered", F.lit(table is CONTRACT_BASE)
        )
        for table, df in sources.items()
    )
    # Materialise so that Spark knows this is small enough to broadcast, avoiding a source shuffle.
    unknown_contracts = materialise(
        contract_numbers.groupBy("unknown_number")
        .agg(F.bool_or("registered").alias("registered"))
        .filter(~F.col("registered"))
        .drop("registered")
    )
    return union_all(
        _find_table_failures(table, df, unknown_contracts)
        for table, df in sources.items()
    )


def _find_table_failures(
    table: SourceTable, df: DataFrame, unknown_contracts: DataFrame
) -> DataFrame:
    checks = _checks(table)
    failure_counts = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
    return (
        df.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .join(
            unknown_contracts,
            F.col(table.contract_column) == F.col("unknown_number"),
            "left",
        )
        .filter(F.greatest(*checks.values()) > 0)
        .select(
            F.lit(table.name).alias("table_name"),
            F.explode(failure_counts).alias("check_name", "failed"),
            F.to_json(F.struct(*table.columns)).alias("record"),
        )
        .filter(F.col("failed") > 0)
    )


def summarise_checks(sources: Sources, failures: DataFrame) -> DataFrame:
    """Count checked and failed rows per table and check, including checks with no failures."""
    checked_counts = union_all(
        df.agg(F.count("*").alias("checked")).select(
            F.lit(table.name).alias("table_name"),
            F.explode(F.lit(list(_checks(table)))).alias("check_name"),
            "checked",
        )
        for table, df in sources.items()
    )
    failure_counts = failures.groupBy("table_name", "check_name").agg(
        F.sum("failed").alias("failed")
    )
    return checked_counts.join(
        failure_counts, ["table_name", "check_name"], "left"
    ).fillna(0, ["failed"])
