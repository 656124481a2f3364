"""Approximate aggregates using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.terms import payment_day
from duebook.operators.payments import filter_receipts

TRAILING_DAYS = 30
# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_PRECISION_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# An account with at least this share of a month's transactions is always flagged as pooled.
POOLED_SHARE_THRESHOLD = 0.01
# Tracking this many accounts keeps the error of every count within 0.1% of the month's rows.
_MAX_TRACKED_ACCOUNTS = 3_000


def estimate_paying_contracts(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct paying contracts per day and over a trailing 30-day window.

    Transactions are scanned once into one HLL sketch per day; the trailing count merges them.
    """
    is_same_day = F.col("days_later") == 0
    return (
        filter_receipts(transactions)
        .groupBy(payment_day().alias("paid_on"))
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg("contract_number", _HLL_PRECISION_BITS).alias("payers"),
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("paid_on", "days_later").alias("payment_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("payments"))).alias("payments"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("payers"))).alias(
                "contracts_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("contracts_30d"),
        )
        .filter(F.col("payments").isNotNull())
    )


def estimate_overdue_percentiles(activity_log: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of days overdue, per month end and plan."""
    days_overdue = -F.col("days_deficit")
    quantiles = F.percentile_approx(
        days_overdue, list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        activity_log.filter(F.col("days_deficit") < 0)
        .groupBy("report_date", "tenure")
        .agg(
            F.count("*").alias("overdue_rows"),
            F.max(days_overdue).alias("max_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def detect_pooled_accounts(transactions: DataFrame) -> DataFrame:
    """Return contract numbers with a disproportionate share of a month's transactions.

    The cutoff is 25% below `POOLED_SHARE_THRESHOLD`, a margin larger than the sketch's error bound.
    """
    cutoff = POOLED_SHARE_THRESHOLD * 0.75
    # Fewer than k accounts can reach the cutoff, even if their counts are overestimated.
    top_accounts = F.call_function(
        "approx_top_k",
        F.col("contract_number"),
        F.lit(int(2 / POOLED_SHARE_THRESHOLD)),
        F.lit(_MAX_TRACKED_ACCOUNTS),
    )
    return (
        transactions.filter(F.col("contract_number").isNotNull())
        .groupBy("report_date")
        .agg(F.count("*").alias("month_rows"), top_accounts.alias("leaders"))
        .select("*", F.inline("leaders").alias("contract_number", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("month_rows") * cutoff)
        .select("report_date", "contract_number", "month_rows", "estimated_rows")
    )
