"""Portfolio credit risk queries based on the history of month-end snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import (
    arrears,
    balances,
    cohorts,
    linkage,
    portfolio,
    projections,
    repossession,
    sketches,
)
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import (
    ACTIVITY_LOG,
    CONTRACT_BASE,
    DAILY_TRANSACTIONS,
    DEFAULTERS_CHECK,
    FORGIVEN_CONTRACTS,
    REPOSSESSIONS,
    Book,
)
from duebook.storage.scratch import materialise


def monthly_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's arrears bucket and outstanding balance at every month end."""
    return arrears.build_account_months(ACTIVITY_LOG.read(spark, data_dir)).select(
        "contract_number", "report_date", "days_overdue", "bucket", "outstanding"
    )


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open balance more than 5, 30 and 90 days overdue, per month and state."""
    return portfolio.compute_portfolio_at_risk(
        ACTIVITY_LOG.read(spark, data_dir), CONTRACT_BASE.read(spark, data_dir)
    )


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between arrears buckets, by contract count and balance."""
    return portfolio.compute_roll_rates(ACTIVITY_LOG.read(spark, data_dir))


def chronic_defaulters(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Distinguish chronic defaulters from customers with occasional or minor delays."""
    return portfolio.compute_default_streaks(ACTIVITY_LOG.read(spark, data_dir), period)


def client_exposure(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate each client's debt across contracts and flag selective defaulters."""
    return portfolio.compute_client_exposure(ACTIVITY_LOG.read(spark, data_dir), period)


def collections_by_arrears_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly collections by whether the contract was current, late or lost."""
    return portfolio.aggregate_collections_by_bucket(
        ACTIVITY_LOG.read(spark, data_dir), DAILY_TRANSACTIONS.read(spark, data_dir)
    )


def forgiveness_outcomes(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Evaluate forgiveness using payments around the revised anniversary and current arrears."""
    return portfolio.compute_forgiveness_outcomes(
        ACTIVITY_LOG.read(spark, data_dir),
        DAILY_TRANSACTIONS.read(spark, data_dir),
        FORGIVEN_CONTRACTS.read(spark, data_dir),
        period,
    )


def vintage_default_curves(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compare monthly cohorts of new leases by how quickly they reach serious default."""
    return cohorts.compute_default_curves(ACTIVITY_LOG.read(spark, data_dir), period)


def time_to_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative probability of ownership by periods elapsed, per lease length."""
    return cohorts.compute_ownership_curves(ACTIVITY_LOG.read(spark, data_dir))


def arrears_projection(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Project the portfolio's distribution across arrears buckets for each of the next 12 months."""
    return projections.project_buckets(ACTIVITY_LOG.read(spark, data_dir), period)


def lifetime_loss_provision(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each open contract's lifetime loss probability and provision amount."""
    return projections.compute_loss_provision(
        ACTIVITY_LOG.read(spark, data_dir), period
    )


def linked_contract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts by shared clients and units to trace re-leases and clusters of losses."""
    return linkage.find_linked_groups(ACTIVITY_LOG.read(spark, data_dir))


def approx_overdue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of days overdue, per month and plan."""
    return sketches.estimate_overdue_percentiles(ACTIVITY_LOG.read(spark, data_dir))


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly opening and closing balances: new leases, paydowns, payoffs and losses."""
    return balances.compute_rollforward(ACTIVITY_LOG.read(spark, data_dir))


def reinstated_contracts(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return contracts reactivated after a repossession, classified as if they were forgiven."""
    book = Book.read(spark, data_dir)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)
    repossessions_df = REPOSSESSIONS.read(spark, data_dir)
    reinstated_df = materialise(
        repossession.find_reinstatements(repossessions_df, book.activity_log, period)
    )
    return repossession.classify_as_forgiven(
        book, checks_df, reinstated_df, period
    ).select(
        "contract_number",
        "current_agent_id",
        "first_repossessed",
        "active_again",
        "exp_payment_date",
        "current_payment_status",
        "monthly_collection_status",
        "final_collection_interval",
        "final_collection_status",
        "final_status_before",
    )


def repossession_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repossessed unit's outcome and the cash recovered against the balance owed."""
    return repossession.compute_recoveries(
        REPOSSESSIONS.read(spark, data_dir),
        ACTIVITY_LOG.read(spark, data_dir),
        DAILY_TRANSACTIONS.read(spark, data_dir),
    )
