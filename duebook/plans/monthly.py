"""The monthly ageing report, with each intermediate step exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import (
    contract_months,
    grace,
    monthly_rules,
    payments,
    register,
    snapshots,
)
from duebook.operators.base_table import build_base_table
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import (
    ACTIVITY_LOG,
    CONTRACT_BASE,
    DAILY_TRANSACTIONS,
    DEFAULTERS_CHECK,
    Book,
)


def ageing_spool(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the main report: each contract's status after the grace window and its ownership."""
    book = Book.read(spark, data_dir)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)
    return grace.build_ageing_report(
        build_base_table(book, period), checks_df, book.activity_log, period
    )


def active_contracts(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return contracts that were active last month and are not lost, with their periods started."""
    return snapshots.get_active_contracts(ACTIVITY_LOG.read(spark, data_dir), period)


def contract_directory(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return leases opened by month end, with their customer, agent, manager and location."""
    return register.build_contract_directory(
        CONTRACT_BASE.read(spark, data_dir), period
    )


def snapshot_paid_periods(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the month's opening and closing snapshots, treating paid-off leases as fully paid."""
    activity_log_df = ACTIVITY_LOG.read(spark, data_dir)
    snapshots_df = snapshots.filter_by_report_dates(
        activity_log_df, period.previous_month_end, period.month_end
    )
    return snapshots.get_account_positions(snapshots_df)


def eligible_payments(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ledger rows used to calculate the month's incentive."""
    return payments.filter_eligible_payments(
        DAILY_TRANSACTIONS.read(spark, data_dir),
        CONTRACT_BASE.read(spark, data_dir),
        period,
    )


def payment_rollup(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each contract's latest payment dates and the month's first payment, total and count."""
    return payments.build_payment_rollup(
        DAILY_TRANSACTIONS.read(spark, data_dir),
        CONTRACT_BASE.read(spark, data_dir),
        period,
    )


def contract_month(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the inputs to the monthly rules: terms, both snapshots, payments and forgiveness."""
    records_df = contract_months.build_month_records(Book.read(spark, data_dir), period)
    return records_df.drop("report_date").distinct()


def expected_periods(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare periods due and paid to classify contracts as ahead, in arrears or up to date."""
    columns = [
        "ltoperiod",
        "paidperiod",
        "expected_paidperiod",
        "prev_exp_pp",
        "advanced_status",
        "owed_period",
        "payment_status",
    ]
    return _select_assessed_columns(spark, data_dir, period, columns)


def due_dates(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each contract's current and next due dates and the payment dates compared to them."""
    columns = [
        "forgiven",
        "exp_payment_date",
        "next_exp_payment_date",
        "payment_date",
        "next_payment_date",
    ]
    return _select_assessed_columns(spark, data_dir, period, columns)


def current_payment_status(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the status (on time, delayed, defaulter or revised anniversary) and matching rule."""
    return _select_assessed_columns(
        spark, data_dir, period, ["rule_no", "current_payment_status"]
    )


def advance_amounts(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the value of periods paid in advance, both in total and added during the month."""
    columns = ["total_advance", "cur_advance_count", "current_for_advance"]
    return _select_assessed_columns(spark, data_dir, period, columns)


def collection_split(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Split collections into the current instalment, a prepaid instalment and recovered arrears."""
    columns = ["curr_month_collection", "prev_collection_curr_month", "overdue_payment"]
    return _select_assessed_columns(spark, data_dir, period, columns)


def incentive_collection(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the amount per contract that is eligible for the collecting partner's incentive."""
    columns = [
        "monthly_payment",
        "payment_count",
        "total_charged_amount",
        "total_incentive_collection",
    ]
    return _select_assessed_columns(spark, data_dir, period, columns)


def monthly_collection_status(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Classify each contract's month by days late, before applying the grace window."""
    columns = [
        "current_payment_status",
        "collection_interval",
        "monthly_collection_status",
    ]
    return _select_assessed_columns(spark, data_dir, period, columns)


def grace_carry(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return paid periods after crediting grace payments, under the standard and strict rules."""
    base_df = build_base_table(Book.read(spark, data_dir), period)
    with_checks_df = grace.with_checks(base_df, DEFAULTERS_CHECK.read(spark, data_dir))
    return grace.with_post_check_values(with_checks_df).select(
        "contract_number",
        "paidperiod",
        "paidperiod_ii",
        grace.strictly_carried_periods().alias("paidperiod_ii_strict"),
        "payment_date_ii",
    )


def grace_interval(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the number of days each contract is late at the end of the grace window."""
    return _build_repayment_log(spark, data_dir, period).select(
        "contract_number",
        "monthly_collection_status",
        "exp_payment_date",
        "final_collection_interval",
        "report_reference_date",
    )


def final_collection_status(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each contract's collection status before and after the grace window."""
    return grace.with_final_status(
        _build_repayment_log(spark, data_dir, period)
    ).select(
        "contract_number",
        "monthly_collection_status",
        "final_collection_interval",
        "final_collection_status",
    )


def ownership_status(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return whether each unit is owned or still leased, with the account's month-end status."""
    return ageing_spool(spark, data_dir, period).select(
        "contract_number", "ltoperiod", "paidperiod_ii", "status", "own_status"
    )


def _select_assessed_columns(
    spark: SparkSession, data_dir: str, period: ReportPeriod, columns: list[str]
) -> DataFrame:
    """Apply the monthly rules and return the distinct values of `columns` for each contract."""
    records_df = contract_months.build_month_records(Book.read(spark, data_dir), period)
    assessed_df = monthly_rules.value(monthly_rules.classify(records_df))
    return assessed_df.select("contract_number", *columns).distinct()


def _build_repayment_log(
    spark: SparkSession, data_dir: str, period: ReportPeriod
) -> DataFrame:
    base_df = build_base_table(Book.read(spark, data_dir), period)
    credited_df = grace.credit_grace_payments(
        base_df, DEFAULTERS_CHECK.read(spark, data_dir)
    )
    return grace.with_final_interval(credited_df, period.grace_end)
