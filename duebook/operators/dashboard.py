"""Dashboard tables built from the ageing history: facts, dimensions and latest contract status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import total

# Maps each dimension's surrogate key to its attribute columns.
DIMENSIONS = {
    "agent_key": ("tm_name", "agent_district", "current_agent_id"),
    "place_key": ("customer_state", "customer_district"),
    "status_key": ("final_collection_status", "own_status"),
}
MEASURES = ("row_count", "collected", "incentive")


def aggregate_facts(ageing: DataFrame) -> DataFrame:
    """Aggregate the measures by report date and dimension attributes, and add surrogate keys.

    Each key is a hash of its dimension's attributes, so it is stable across runs.
    """
    attribute_cols = [column for columns in DIMENSIONS.values() for column in columns]
    surrogate_keys = (
        F.xxhash64(F.to_json(F.struct(*columns))).alias(key)
        for key, columns in DIMENSIONS.items()
    )
    totals = ageing.groupBy("report_date", *attribute_cols).agg(
        F.count("*").alias("row_count"),
        total("total_charged_amount").alias("collected"),
        total("total_incentive_collection").alias("incentive"),
    )
    return totals.select("report_date", *surrogate_keys, *attribute_cols, *MEASURES)


def get_latest_standings(ageing: DataFrame) -> DataFrame:
    """Return each contract's latest monthly summary and the number of `months` it appears in."""

    def value_or_conflict(column: str) -> Column:
        is_consistent = F.min(column) == F.max(column)
        return (
            F.when(is_consistent, F.min(column)).otherwise("Conflicting").alias(column)
        )

    monthly_summary = ageing.groupBy("contract_number", "report_date").agg(
        F.count("*").alias("row_count"),
        value_or_conflict("final_collection_status"),
        value_or_conflict("own_status"),
        F.max("total_incentive_collection").alias("incentive"),
    )
    _, *summary_cols = monthly_summary.columns
    return (
        monthly_summary.groupBy("contract_number")
        .agg(
            F.max(F.struct(*summary_cols)).alias("latest"),
            F.count("*").cast("int").alias("months"),
        )
        .select("contract_number", "months", "latest.*")
        .select("contract_number", "report_date", "months", *summary_cols[1:])
    )
