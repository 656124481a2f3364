"""Build the ageing report from the base table: grace payments, final status and ownership."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.spread import KeyPartitioner
from duebook.functions.terms import classify_delay
from duebook.operators.contract_months import RECORD_WEIGHT
from duebook.operators.copies import (
    PartitionStrategy,
    partition_by_column,
    deal_evenly,
    partition_selected,
    skew_join,
)
from duebook.operators.monthly_rules import payment_delay
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import MINOR_DELAY_DAYS, ReportPeriod
from duebook.storage.tables import build_pushdown_filter

# Skew threshold: the most snapshots and checks per contract-month that one task should handle.
CROWDED_ROWS = 100

_CONTRACT_KEY = ("contract_number",)
_CONTRACT_MONTH_KEY = ("contract_number", "report_date")
# Aliases for the grace check columns, to avoid name collisions with the base table.
_CHECK_COLUMNS = {"paidperiod": "checked_periods", "payment_date": "checked_date"}
# Columns that the ageing report adds to the base table, in published order.
_ADDED_COLUMNS = (
    "paidperiod_ii",
    "payment_date_ii",
    "final_collection_interval",
    "report_reference_date",
    "final_collection_status",
    "status",
    "own_status",
)


def carried_periods() -> Column:
    """Return the periods paid by grace end: the month-end count, unless the check's is higher."""
    paid_periods = F.col("paidperiod")
    checked_periods = F.col("checked_periods")
    return F.when(checked_periods > paid_periods, checked_periods).otherwise(
        paid_periods
    )


def strictly_carried_periods() -> Column:
    """Return the periods paid by grace end, or null if the contract has no grace check."""
    paid_periods = F.col("paidperiod")
    checked_periods = F.col("checked_periods")
    return F.when(paid_periods > checked_periods, paid_periods).otherwise(
        checked_periods
    )


def with_checks(base: DataFrame, checks: DataFrame) -> DataFrame:
    """Left join the grace checks by contract, producing one row per base row and matching check."""
    return skew_join(
        base, _CONTRACT_KEY, (checks.withColumnsRenamed(_CHECK_COLUMNS), "left")
    )


def with_checks_and_status(
    base: DataFrame,
    checks: DataFrame,
    snapshots: DataFrame,
    on: Sequence[str] = _CONTRACT_KEY,
    deal: PartitionStrategy = deal_evenly,
) -> DataFrame:
    """Left join the checks as in `with_checks`, and inner join `snapshots` to add `status`."""
    checks = checks.withColumnsRenamed(_CHECK_COLUMNS)
    statuses = snapshots.select(*on, "status")
    return skew_join(base, on, (checks, "left"), (statuses, "inner"), deal=deal)


def with_post_check_values(
    df: DataFrame, periods_rule: Callable[[], Column] = carried_periods
) -> DataFrame:
    """Add the periods paid and the payment date after applying each row's grace check."""
    return df.withColumns(
        {"paidperiod_ii": periods_rule(), "payment_date_ii": F.col("checked_date")}
    )


def credit_grace_payments(
    base: DataFrame,
    checks: DataFrame,
    periods_rule: Callable[[], Column] = carried_periods,
) -> DataFrame:
    """Credit the payments captured in the grace window to the report month."""
    return with_post_check_values(with_checks(base, checks), periods_rule).drop(
        *_CHECK_COLUMNS.values()
    )


def _is_unpaid_at_close() -> Column:
    """Check whether the month closed unpaid, so that a grace payment may still change its status."""
    return F.col("monthly_collection_status").isin(
        labels.UNPAID, labels.REVISED_ANNIVERSARY
    )


def _status_decided_at_close() -> Column:
    """Return the final status of a month that needs no grace payment, or null otherwise.

    A contract on a revised cycle that is still in service is classified by its latest payment.
    """
    status = F.col("monthly_collection_status")
    is_revised_and_in_service = (status == labels.REVISED_ANNIVERSARY) & (
        F.col("days_deficit") > 0
    )
    return F.when(~_is_unpaid_at_close(), status).when(
        is_revised_and_in_service, classify_delay(payment_delay())
    )


def provisional_status() -> Column:
    """Return the final status of a base row, assuming nothing is paid in the grace window."""
    return F.coalesce(_status_decided_at_close(), F.lit(labels.LATE_UNPAID))


def with_final_interval(carried: DataFrame, grace_end: date | Column) -> DataFrame:
    """Add the days late: up to the grace payment if it covered a period, else to the grace end."""
    grace_payment_date = F.when(
        F.col("paidperiod_ii") > F.col("paidperiod"), F.col("payment_date_ii")
    )
    days_late = F.datediff(
        F.coalesce(grace_payment_date, F.lit(grace_end)), "exp_payment_date"
    )
    interval = F.when(_is_unpaid_at_close(), days_late).otherwise(
        F.col("collection_interval")
    )
    return carried.withColumns(
        {
            "final_collection_interval": interval,
            "report_reference_date": F.lit(grace_end).cast("string"),
        }
    )


def with_final_status(df: DataFrame) -> DataFrame:
    """Add the final status, reclassifying contracts that were cured in the grace window.

    A cure requires the periods paid to equal the periods due; a contract that pays more periods
    than are due is still classified as unpaid.
    """
    days_late = F.col("final_collection_interval")
    is_caught_up = F.col("paidperiod_ii") == F.col("expected_paidperiod")
    is_cured = is_caught_up & F.col("payment_date_ii").isNotNull()
    status_after_grace = (
        F.when(is_cured & (days_late <= MINOR_DELAY_DAYS), labels.MINOR_DELAY)
        .when(is_cured & (days_late > MINOR_DELAY_DAYS), labels.LATE_PAID)
        .otherwise(labels.LATE_UNPAID)
    )
    return df.withColumn(
        "final_collection_status",
        F.coalesce(_status_decided_at_close(), status_after_grace),
    )


def with_account_status(
    rows: DataFrame, activity_log: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Inner join the month-end snapshots to add `status`, producing one row per match."""
    statuses = filter_by_report_dates(activity_log, period.month_end).select(
        "contract_number", "status"
    )
    return skew_join(rows, _CONTRACT_KEY, (statuses, "inner"))


def with_ownership(carried: DataFrame) -> DataFrame:
    """Add `own_status`: a customer known to have paid the whole term owns the unit."""
    is_owner = F.col("paidperiod_ii") >= F.col("ltoperiod")
    return carried.withColumn(
        "own_status", F.when(is_owner, labels.OWNER).otherwise(labels.LEASING)
    )


def with_outcome(carried: DataFrame, grace_end: date | Column) -> DataFrame:
    """Add the days late, final status and ownership, based on the periods paid by grace end."""
    return with_ownership(with_final_status(with_final_interval(carried, grace_end)))


def outcomes(
    base: DataFrame, defaulters_check: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Build the ageing report without `status` and without fan-out from duplicate source rows.

    This is the cheaper input for anything that counts contracts rather than report rows.
    """
    checks = defaulters_check.distinct().withColumnsRenamed(_CHECK_COLUMNS)
    return with_outcome(
        with_post_check_values(base.join(checks, "contract_number", "left")),
        period.grace_end,
    )


def build_ageing_report(
    base: DataFrame,
    defaulters_check: DataFrame,
    activity_log: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Add the seven grace and ownership columns to the base table, preserving duplicate rows."""
    closing_snapshots = filter_by_report_dates(activity_log, period.month_end)
    joined_df = with_checks_and_status(base, defaulters_check, closing_snapshots)
    return with_outcome(with_post_check_values(joined_df), period.grace_end).selectExpr(
        *base.columns, *_ADDED_COLUMNS
    )


def is_skewed_contract(checks: DataFrame, activity_log: DataFrame) -> Column:
    """Return a predicate for contracts with more than `CROWDED_ROWS` checks and snapshots in a month.

    The predicate may also match contracts that are not skewed.
    """
    key_rows = (
        checks.select(*_CONTRACT_MONTH_KEY)
        .union(activity_log.select(*_CONTRACT_MONTH_KEY))
        .dropna()
    )
    skewed_keys = (
        key_rows.groupBy(*_CONTRACT_MONTH_KEY)
        .count()
        .filter(F.col("count") > CROWDED_ROWS)
    )
    return build_pushdown_filter(skewed_keys.select(*_CONTRACT_KEY).distinct())


def ageing_history(
    history: DataFrame,
    checks: DataFrame,
    activity_log: DataFrame,
    grace_days: int,
    skew_filter: Column | None = None,
) -> DataFrame:
    """Build the ageing report for multiple months from base rows and checks with a report date.

    Base rows already partitioned by contract are shuffled only once, which also leaves each task
    with few months, ready for a write partitioned by month. If `skew_filter` is given, only the
    matching contracts are shuffled and all other rows stay partitioned by contract.
    """
    partitioner = KeyPartitioner.sized_for(activity_log, RECORD_WEIGHT)
    if skew_filter is None:
        strategy = partition_by_column(
            "report_date",
            activity_log.select("report_date").distinct().count(),
            partitioner,
        )
    else:
        # The skewed rows may all belong to a single month.
        strategy = partition_selected(
            skew_filter, partition_by_column("report_date", 1, partitioner)
        )
    snapshots = partitioner(activity_log, *_CONTRACT_MONTH_KEY)
    joined_df = with_checks_and_status(
        history, checks, snapshots, _CONTRACT_MONTH_KEY, strategy
    )
    report_df = with_outcome(
        with_post_check_values(joined_df), F.date_add("report_date", grace_days)
    )
    return report_df.selectExpr(*history.columns, *_ADDED_COLUMNS)
