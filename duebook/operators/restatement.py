"""Source corrections for restating a month: re-date late bookings and remove refunded payments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.joins import join_null_safe
from duebook.functions.money import total
from duebook.functions.terms import is_booked_late, payment_day
from duebook.operators.copies import except_all_skewed
from duebook.operators.payments import filter_repayments
from duebook.period import ReportPeriod
from duebook.sources import Book

_DIFF_SIDES = ("before", "after")
_COMPARED_COLUMNS = ("collected", "incentive", "status")


def find_affected_contracts(transactions: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return contracts with a late booking that moves into, out of or across the report month.

    Bookings from before the month can only move further back, so earlier partitions are not read.
    """
    crosses_month = (F.col("report_date") > period.previous_month_end) & (
        payment_day() <= period.month_end
    )
    late_bookings = filter_repayments(transactions).filter(
        is_booked_late() & crosses_month
    )
    return late_bookings.select("contract_number").distinct()


def filter_book_to_contracts(book: Book, contracts: DataFrame) -> Book:
    """Return the book with its contract base filtered to `contracts`, so only they are assessed."""
    contract_base = book.contract_base.distinct().join(
        contracts, "contract_number", "left_semi"
    )
    return replace(book, contract_base=contract_base)


def restate_late_bookings(book: Book) -> Book:
    """Return the book with every late booking moved to the month it was paid in."""
    restated_date = F.when(is_booked_late(), F.last_day(payment_day())).otherwise(
        F.col("report_date")
    )
    ledger = book.daily_transactions.withColumn("report_date", restated_date)
    return replace(book, daily_transactions=ledger)


def remove_refunded_repayments(
    book: Book, refunded: DataFrame, period: ReportPeriod
) -> Book:
    """Remove one matching transaction from the book's report month for each row in `refunded`."""
    ledger = book.daily_transactions
    in_month = F.col("report_date") == period.month_end
    unrefunded_df = except_all_skewed(ledger.filter(in_month), refunded)
    return replace(
        book, daily_transactions=ledger.filter(~in_month).unionByName(unrefunded_df)
    )


def diff_base_tables(
    before: DataFrame, after: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return contracts present in both base tables whose collections, incentive or status differ.

    Rows are aggregated and compared by contract number and any `extra_keys` columns.
    """
    keys = ["contract_number", *extra_keys]
    before_totals, after_totals = (
        base.groupBy(*keys).agg(
            F.struct(
                total("total_charged_amount").alias("collected"),
                total("total_incentive_collection").alias("incentive"),
                F.min("monthly_collection_status").alias("status"),
            ).alias(side)
        )
        for side, base in zip(_DIFF_SIDES, (before, after))
    )
    diff_columns = (
        F.col(side)[name].alias(f"{name}_{side}")
        for name in _COMPARED_COLUMNS
        for side in _DIFF_SIDES
    )
    return (
        join_null_safe(before_totals, after_totals, keys, "inner")
        .filter(F.col("before") != F.col("after"))
        .select(*keys, *diff_columns)
    )
