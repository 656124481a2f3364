"""Audit and reconciliation queries for the ageing report and the transaction ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import to_money
from duebook.operators import (
    attribution,
    gaming,
    grace,
    ledger_audits,
    report_audits,
    restatement,
)
from duebook.operators.base_table import base_history, build_base_table
from duebook.operators.payments import prune_book_ledger
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import (
    ACTIVITY_LOG,
    CONTRACT_BASE,
    DAILY_TRANSACTIONS,
    DEFAULTERS_CHECK,
    Book,
)
from duebook.storage.scratch import materialise


def report_exclusions(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return whether each known contract is in the monthly report, with any exclusion reason."""
    return report_audits.find_exclusion_reasons(
        ACTIVITY_LOG.read(spark, data_dir), CONTRACT_BASE.read(spark, data_dir), period
    )


def ageing_version_diff(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Diff the single-pass and staged reports, for review before switching between them."""
    book = Book.read(spark, data_dir)
    return report_audits.compare_carry_rules(
        build_base_table(book, period),
        DEFAULTERS_CHECK.read(spark, data_dir),
        book.activity_log,
        period,
    )


def fan_out_audit(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find contracts duplicated by join fan-out, with the cause and double-counted incentive."""
    book = prune_book_ledger(Book.read(spark, data_dir), period)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)
    return report_audits.audit_join_fan_out(
        build_base_table(book, period), book, checks_df, period
    )


def incentive_overcredit_audit(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find incentive not backed by cash, such as a token payment credited as a full instalment."""
    return report_audits.find_overcredits(
        build_base_table(Book.read(spark, data_dir), period)
    )


def incentive_audit_sample(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return a deterministic sample of contracts, stratified by final status and seeded by month."""
    base_df = build_base_table(Book.read(spark, data_dir), period)
    outcomes_df = grace.outcomes(
        base_df, DEFAULTERS_CHECK.read(spark, data_dir), period
    )
    return report_audits.draw_stratified_sample(
        outcomes_df, seed=period.month_end.toordinal()
    )


def grace_check_reconciliation(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile grace checks against ledger payments for the same dates."""
    return ledger_audits.reconcile_grace_checks(
        DAILY_TRANSACTIONS.read(spark, data_dir),
        DEFAULTERS_CHECK.read(spark, data_dir),
        period,
    )


def ledger_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where periods were credited without payment, or payments were not credited."""
    return ledger_audits.reconcile_snapshots(
        ACTIVITY_LOG.read(spark, data_dir), DAILY_TRANSACTIONS.read(spark, data_dir)
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments omitted from all reports because their contract is null or unknown."""
    return ledger_audits.find_unmatched_payments(
        DAILY_TRANSACTIONS.read(spark, data_dir), CONTRACT_BASE.read(spark, data_dir)
    )


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repayments booked or paid twice, which inflate payment counts and affect incentives."""
    return ledger_audits.double_payments(DAILY_TRANSACTIONS.read(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the repayment it reverses, which still counts towards incentives."""
    return ledger_audits.match_refunds(DAILY_TRANSACTIONS.read(spark, data_dir))


def incentive_clawback(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the incentive clawback for refunded repayments, per agent and contract.

    The month is recomputed with one repayment removed for each refund. Contracts whose incentive
    stays the same or increases are excluded.
    """
    book = Book.read(spark, data_dir)
    all_refunded_df = ledger_audits.find_refunded_repayments(book.daily_transactions)
    refunded_df = materialise(filter_by_report_dates(all_refunded_df, period.month_end))
    contracts_df = refunded_df.select("contract_number").distinct()
    original_book = restatement.filter_book_to_contracts(
        prune_book_ledger(book, period), contracts_df
    )
    corrected_book = restatement.remove_refunded_repayments(
        original_book, refunded_df, period
    )
    before_df = build_base_table(original_book, period)
    after_df = build_base_table(corrected_book, period)
    clawback = to_money(F.col("incentive_before") - F.col("incentive_after"))
    diff_df = restatement.diff_base_tables(before_df, after_df, "current_agent_id")
    return diff_df.withColumn("clawback", clawback).filter(clawback > 0)


def agent_gaming_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents for anomalies in token payments, month-end spikes and post-close refunds."""
    book = Book.read(spark, data_dir)
    refunds_df = ledger_audits.match_refunds(book.daily_transactions)
    return gaming.with_anomaly_scores(
        gaming.count_pattern_months(base_history(book), refunds_df)
    )


def unmatched_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute repayments on a null, unknown or pooled account to their most likely contract."""
    book = Book.read(spark, data_dir)
    return attribution.attribute_unmatched_payments(
        book.daily_transactions, book.activity_log, book.contract_base
    )
