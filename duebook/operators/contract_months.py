"""Build the input records for the monthly rules from contract terms, snapshots and payments.

Conflicting source rows produce one record per combination, and all of them are reported.
Each input is deduplicated before it is joined, so exact duplicates never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import month_index, previous_month_end
from duebook.functions.joins import join_along
from duebook.functions.money import sum_money
from duebook.functions.spread import KeyPartitioner
from duebook.functions.terms import payment_day
from duebook.operators import payments, register, snapshots
from duebook.period import ReportPeriod, end_of_month_before
from duebook.sources import Book

# Approximate memory footprint of the record built from one snapshot, relative to a narrow row.
RECORD_WEIGHT = 4


def build_month_records(book: Book, period: ReportPeriod) -> DataFrame:
    """Build the records for one report month. All joins share the same partitioning by contract.

    The month-end snapshots are scanned twice, for contract terms and for account positions, which
    use different columns. Every other input is scanned once.
    """
    closing_snapshots = snapshots.filter_by_report_dates(
        book.activity_log, period.month_end
    )
    opening_periods = _get_active_opening_periods(
        snapshots.filter_by_report_dates(book.activity_log, period.previous_month_end)
    )
    listed_from = F.col("listed_from")
    opened_on = F.min(listed_from).over(Window.partitionBy("contract_number"))
    leases = (
        register.get_lease_entries(book.contract_base)
        .filter(listed_from <= period.month_end)
        .withColumn("opened_on", opened_on)
    )
    rollup = payments.aggregate_payments(book.daily_transactions, period).drop(
        "created_date"
    )
    rollup_join_condition = (F.col("contract_number") == F.col("paying_contract")) & (
        F.col("opened_on") <= period.previous_month_end
    )
    return (
        snapshots.get_open_contract_terms(closing_snapshots)
        .drop("report_date", "created_day")
        .join(leases, "contract_number")
        .join(opening_periods, "contract_number")
        .join(
            snapshots.get_account_positions(closing_snapshots).distinct(),
            "contract_number",
        )
        .join(
            rollup.withColumnRenamed("contract_number", "paying_contract"),
            rollup_join_condition,
            "left",
        )
        .drop("listed_from", "opened_on", "paying_contract")
        .transform(register.with_forgiveness, book.forgiven_contracts)
    )


def build_history_records(
    book: Book, months: Collection[date] | None = None
) -> DataFrame:
    """Build the records for the given report months (default: all) in one pass over the ledger.

    Each input is repartitioned by contract once, with a partition count sized for the snapshots.
    The joins are co-partitioned, so the assembled records are never shuffled.
    """
    closing_snapshots = opening_snapshots = book.activity_log
    if months is not None:
        closing_snapshots = snapshots.filter_by_report_dates(closing_snapshots, *months)
        opening_snapshots = snapshots.filter_by_report_dates(
            opening_snapshots, *map(end_of_month_before, months)
        )
    partitioner = KeyPartitioner.sized_for(closing_snapshots, RECORD_WEIGHT)
    closing_snapshots = partitioner(closing_snapshots, "contract_number")
    opening_snapshots = partitioner(
        opening_snapshots, "contract_number"
    ).withColumnRenamed("report_date", "opening_date")
    opening_periods = _get_active_opening_periods(opening_snapshots, "opening_date")
    account_positions = snapshots.get_account_positions(closing_snapshots).distinct()
    return (
        snapshots.get_open_contract_terms(closing_snapshots)
        .withColumn("opening_date", previous_month_end("report_date"))
        .transform(join_along, opening_periods, ["contract_number", "opening_date"])
        .transform(join_along, account_positions, ["contract_number", "report_date"])
        .join(register.get_lease_entries(book.contract_base), "contract_number")
        .filter(F.col("listed_from") <= F.col("report_date"))
        .transform(_with_rollups_as_of, book, partitioner)
        .transform(register.with_forgiveness, book.forgiven_contracts)
        .drop("created_day", "opening_date", "listed_from")
    )


def _get_active_opening_periods(activity_log: DataFrame, *date_cols: str) -> DataFrame:
    """Return the distinct paid-period counts of each contract on dates when it is active.

    Pass the date column in `date_cols` if the snapshots cover more than one date.
    """
    contract_date_window = Window.partitionBy("contract_number", *date_cols)
    paid_periods = snapshots.credited_periods().alias("previous_paidperiod")
    return (
        activity_log.groupBy("contract_number", *date_cols, paid_periods)
        .agg(F.bool_or(F.col("new_active_status") == labels.ACTIVE).alias("active"))
        .withColumn("active", F.bool_or("active").over(contract_date_window))
        .filter("active")
        .drop("active")
    )


def _build_booking_intervals(
    transactions: DataFrame, spread: KeyPartitioner
) -> DataFrame:
    """Build running payment aggregates per contract and start date, valid until the next booking.

    Each window partition has one row per month with bookings, so the month count bounds its size.
    """
    contract_start_window = Window.partitionBy("contract_number", "created_date")
    # Both windows are ordered by month first so that they can share a single sort.
    booking_window = contract_start_window.orderBy("booked_month", "booked")
    prior_months_window = contract_start_window.orderBy("booked_month").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        payments.filter_repayments(transactions)
        .groupBy(
            "contract_number", "created_date", F.col("report_date").alias("booked")
        )
        .agg(
            F.min(payment_day()).alias("first_day"),
            F.max(payment_day()).alias("last_day"),
            sum_money("amount").alias("amount"),
            F.count("*").alias("payments"),
        )
        # Repartition by contract once; the windows and downstream joins reuse this shuffle.
        .transform(spread, "contract_number")
        .withColumn("booked_month", month_index("booked"))
        .withColumns(
            {
                "is_first": F.row_number().over(booking_window) == 1,
                "next_booked": F.lead("booked").over(booking_window),
                "last_day_so_far": F.max("last_day").over(booking_window),
                "last_day_before": F.max("last_day").over(prior_months_window),
            }
        )
    )


def _with_rollups_as_of(
    records: DataFrame, book: Book, spread: KeyPartitioner
) -> DataFrame:
    """Add the `payments.build_payment_rollup` columns as of each record's report month."""
    intervals = (
        _build_booking_intervals(book.daily_transactions, spread)
        .join(register.get_lease_open_dates(book.contract_base), "contract_number")
        .withColumnRenamed("contract_number", "paying_contract")
    )
    booked_date, closing_date, opening_date = map(
        F.col, ("booked", "report_date", "opening_date")
    )
    is_booked_in_month = booked_date == closing_date
    # The first interval also matches earlier months, where it yields a payment count of zero.
    as_of_join_condition = (
        (F.col("contract_number") == F.col("paying_contract"))
        & (F.col("opened_on") <= opening_date)
        & (F.col("is_first") | (booked_date <= closing_date))
        & (F.col("next_booked").isNull() | (closing_date < F.col("next_booked")))
    )
    return records.join(intervals, as_of_join_condition, "left").select(
        *records.columns,
        F.when(booked_date <= opening_date, F.col("last_day_so_far"))
        .when(booked_date <= closing_date, F.col("last_day_before"))
        .alias("previous_payment_date"),
        F.when(booked_date <= closing_date, F.col("last_day_so_far")).alias(
            "last_payment_date"
        ),
        F.when(is_booked_in_month, F.col("first_day")).alias("min_payment_date"),
        F.when(is_booked_in_month, F.col("amount")).alias("total_charged_amount"),
        F.when(is_booked_in_month, F.col("payments"))
        .when(booked_date.isNotNull(), 0)
        .alias("payment_count"),
    )
