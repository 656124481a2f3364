"""Monthly performance reports for agents, their managers and the monitoring dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import agent_reports, grace, status_reports
from duebook.operators.base_table import base_history, build_base_table
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.plans.monthly import ageing_spool
from duebook.sources import DEFAULTERS_CHECK, Book


def agent_incentive_statement(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build the statement used to pay partners: incentive-eligible collections per agent."""
    return agent_reports.build_incentive_statement(
        build_base_table(Book.read(spark, data_dir), period)
    )


def agent_incentive_payout(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each agent's payable and disputed collections without double-counting contracts."""
    return agent_reports.compute_payouts(
        build_base_table(Book.read(spark, data_dir), period)
    )


def territory_collection_rollup(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up collections and unpaid contracts by manager, district and agent, with subtotals."""
    return agent_reports.build_territory_rollup(ageing_spool(spark, data_dir, period))


def agent_leaderboard(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Rank agents by the share of their contracts that paid on time; ties share a rank."""
    return agent_reports.build_leaderboard(
        _compute_grace_outcomes(spark, data_dir, period)
    )


def agent_incentive_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's incentive history, with month-over-month change and year-to-date total."""
    return agent_reports.compute_incentive_trend(
        base_history(Book.read(spark, data_dir))
    )


def collection_worklist(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each agent's top 20 unpaid contracts to follow up, ranked by amount owed."""
    return agent_reports.build_worklist(
        _compute_grace_outcomes(spark, data_dir, period)
    )


def region_status_pivot(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Pivot final statuses by the customer's state, district and ownership status."""
    return status_reports.pivot_status_by_region(ageing_spool(spark, data_dir, period))


def grace_reprieves_by_day(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count the contracts that are no longer reported unpaid with each additional grace day."""
    base_df = build_base_table(Book.read(spark, data_dir), period)
    return status_reports.count_unpaid_by_grace_day(
        base_df, DEFAULTERS_CHECK.read(spark, data_dir), period
    )


def ownership_transfers(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find contracts whose unit transferred to the customer in the month or its grace window."""
    return status_reports.find_ownership_transfers(
        _compute_grace_outcomes(spark, data_dir, period), period
    )


def collection_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collection status transitions between consecutive monthly reports."""
    return status_reports.count_status_transitions(
        base_history(Book.read(spark, data_dir))
    )


def _compute_grace_outcomes(
    spark: SparkSession, data_dir: str, period: ReportPeriod
) -> DataFrame:
    base_df = build_base_table(Book.read(spark, data_dir), period)
    return grace.outcomes(base_df, DEFAULTERS_CHECK.read(spark, data_dir), period)
