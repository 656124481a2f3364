"""Filters and per-contract aggregations for ledger repayments.

A single pooled account can hold a large share of the ledger. To limit this skew, payments are
aggregated before any join, so that map-side aggregation reduces that account's rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.money import sum_money, total
from duebook.functions.terms import is_repayment, payment_day
from duebook.operators.register import get_incentive_leases
from duebook.period import ReportPeriod
from duebook.sources import Book
from duebook.storage.scratch import materialise


def filter_repayments(transactions: DataFrame) -> DataFrame:
    """Return repayments with a non-null contract number, regardless of date or amount."""
    return transactions.filter(is_repayment() & F.col("contract_number").isNotNull())


def filter_receipts(transactions: DataFrame) -> DataFrame:
    """Return repayments with a non-null payment date and a positive amount."""
    return filter_repayments(transactions).filter(
        F.col("payment_date").isNotNull() & (F.col("amount") > 0)
    )


def filter_grace_window_payments(
    payments: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return payments made during the period's grace window, regardless of booking date."""
    return payments.filter(payment_day().between(period.grace_start, period.grace_end))


def aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate `payments` and `amount` per contract and `payment_day`, excluding undated payments.

    The result has at most one row per calendar day for any contract, so it is safe to window over.
    """
    return (
        payments.filter(F.col("payment_date").isNotNull())
        .groupBy("contract_number", payment_day().alias("payment_day"))
        .agg(F.count("*").alias("payments"), total("amount").alias("amount"))
    )


def aggregate_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate repayments per contract and booking month: count, amount, first and last date."""
    return (
        filter_repayments(transactions)
        .groupBy("contract_number", "report_date")
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            F.min(payment_day()).alias("first_payment_date"),
            F.max(payment_day()).alias("last_payment_date"),
        )
    )


def filter_eligible_payments(
    transactions: DataFrame, contract_base: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return all repayments for leases opened before the report month.

    The leases are deduplicated on more columns than the join key, so both sides are shuffled
    specifically for this join. Adaptive query execution needs that to split the skewed partition
    of a pooled account.
    """
    leases = get_incentive_leases(contract_base, period).distinct()
    return filter_repayments(transactions).join(leases, "contract_number", "left_semi")


def aggregate_payments(transactions: DataFrame, period: ReportPeriod) -> DataFrame:
    """Aggregate the latest payment dates and the month's totals per contract and start date.

    Supports batch and streaming input. Later months are read too: a contract that has only paid
    after the report month gets a count of zero, which the report distinguishes from never paying.
    """
    booking_date = F.col("report_date")
    paid_on = payment_day()
    in_month = booking_date == period.month_end
    return (
        filter_repayments(transactions)
        .groupBy("contract_number", "created_date")
        .agg(
            F.max(F.when(booking_date <= period.previous_month_end, paid_on)).alias(
                "previous_payment_date"
            ),
            F.max(F.when(booking_date <= period.month_end, paid_on)).alias(
                "last_payment_date"
            ),
            F.min(F.when(in_month, paid_on)).alias("min_payment_date"),
            sum_money(F.when(in_month, F.col("amount"))).alias("total_charged_amount"),
            F.count_if(in_month).alias("payment_count"),
        )
    )


def latest_repayments(payments: DataFrame, *per: str) -> DataFrame:
    """Return the latest `payment_date` grouped by contract, start date and any columns in `per`."""
    latest_payment_date = F.max("payment_date").alias("payment_date")
    return payments.groupBy("contract_number", "created_date", *per).agg(
        latest_payment_date
    )


def monthly_latest_repayments(transactions: DataFrame) -> DataFrame:
    """Return the `latest_repayments` for each booking month."""
    return latest_repayments(filter_repayments(transactions), "report_date")


def prune_book_ledger(
    book: Book, period: ReportPeriod, latest_payments: DataFrame | None = None
) -> Book:
    """Return a book with a much smaller ledger that produces the same rollup.

    The rollup needs only the `latest_repayments` from prior months. Unless passed as
    `latest_payments`, they are computed and materialised, so that the month can be assessed
    repeatedly without rescanning the ledger's history.
    """
    ledger = book.daily_transactions
    is_prior_month = F.col("report_date") <= period.previous_month_end
    if latest_payments is None:
        latest_payments = materialise(
            latest_repayments(filter_repayments(ledger.filter(is_prior_month)))
        )
    carried_forward = latest_payments.withColumns(
        {
            "payment_classification": F.lit(labels.REPAYMENT_CLASSES[0]),
            "report_date": F.lit(period.previous_month_end),
        }
    )
    pruned_ledger = ledger.filter(~is_prior_month).unionByName(
        carried_forward, allowMissingColumns=True
    )
    return replace(book, daily_transactions=pruned_ledger)


def filter_to_incentive_leases(
    rollup: DataFrame, contract_base: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Filter a rollup to leases opened before the report month."""
    leases = (
        get_incentive_leases(contract_base, period).select("contract_number").distinct()
    )
    return rollup.join(leases, "contract_number")


def build_payment_rollup(
    transactions: DataFrame, contract_base: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Build the rollup of eligible payments."""
    return filter_to_incentive_leases(
        aggregate_payments(transactions, period), contract_base, period
    )
