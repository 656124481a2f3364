"""Instalment and cash flow queries over the full lifetime of each contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import cash_flow, cures, instalments, sketches
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import ACTIVITY_LOG, CONTRACT_BASE, DAILY_TRANSACTIONS


def instalment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lease's instalment schedule on its original 30-day cycle."""
    return instalments.build_schedule(_load_lease_terms(spark, data_dir))


def instalment_settlement(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the date each instalment was paid in full and the number of days it was late."""
    return instalments.compute_settlement(
        _load_lease_terms(spark, data_dir),
        DAILY_TRANSACTIONS.read(spark, data_dir),
        period,
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate received payments to instalments, oldest first (FIFO)."""
    return instalments.allocate_payments(
        _load_lease_terms(spark, data_dir), DAILY_TRANSACTIONS.read(spark, data_dir)
    )


def collection_efficiency(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of each month's instalments collected within that month, per state."""
    return instalments.collection_efficiency(
        _load_lease_terms(spark, data_dir),
        DAILY_TRANSACTIONS.read(spark, data_dir),
        CONTRACT_BASE.read(spark, data_dir),
        period,
    )


def first_instalment_default(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Rate agents by how many of their leases default on the first instalment."""
    return instalments.compute_first_instalment_defaults(
        _load_lease_terms(spark, data_dir),
        DAILY_TRANSACTIONS.read(spark, data_dir),
        CONTRACT_BASE.read(spark, data_dir),
        period,
    )


def receivables_maturity(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate the remaining instalments of open leases by month, listing arrears separately."""
    return instalments.compute_receivables_maturity(
        ACTIVITY_LOG.read(spark, data_dir), period
    )


def contract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's account statement: its transactions with a running total."""
    return cash_flow.statements(DAILY_TRANSACTIONS.read(spark, data_dir))


def grace_window_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments in each month's grace window, the first days of the following month."""
    return cash_flow.aggregate_grace_window_payments(
        DAILY_TRANSACTIONS.read(spark, data_dir), ACTIVITY_LOG.read(spark, data_dir)
    )


def ledger_grace_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive grace checks for every month from the ledger instead of using captured checks."""
    return cures.derive_grace_checks(
        ACTIVITY_LOG.read(spark, data_dir), DAILY_TRANSACTIONS.read(spark, data_dir)
    )


def daily_collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of daily collections per state, for charting."""
    return cash_flow.compute_daily_trend(
        DAILY_TRANSACTIONS.read(spark, data_dir), CONTRACT_BASE.read(spark, data_dir)
    )


def approx_paying_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of paying contracts per day and over a trailing 30-day window."""
    return sketches.estimate_paying_contracts(DAILY_TRANSACTIONS.read(spark, data_dir))


def approx_pooled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts whose share of a month's transactions is high enough to distort incentives."""
    return sketches.detect_pooled_accounts(DAILY_TRANSACTIONS.read(spark, data_dir))


def _load_lease_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.get_lease_terms(ACTIVITY_LOG.read(spark, data_dir))
