"""Contract terms and payment progress derived from month-end snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import periods_started
from duebook.functions.terms import is_lease, is_paid_off
from duebook.period import ReportPeriod


def filter_by_report_dates(df: DataFrame, *report_dates: date) -> DataFrame:
    """Filter to the given report dates; partition pruning skips all others."""
    return df.filter(F.col("report_date").isin(*report_dates))


def credited_periods() -> Column:
    """Return the periods paid, counting a paid-off lease in full even after an early buyout."""
    return F.when(is_lease() & is_paid_off(), F.col("ltoperiod")).otherwise(
        F.col("paidperiod")
    )


def get_account_positions(snapshots: DataFrame) -> DataFrame:
    """Return the account's payment and activation progress, one row per snapshot row."""
    return snapshots.select(
        "contract_number",
        "report_date",
        "status",
        "ltoperiod",
        credited_periods().alias("paidperiod"),
        "total_days_activated",
        F.col("last_status_update").cast("date"),
        F.col("next_status_update").cast("date"),
        "days_deficit",
        "lto_exit_date",
    )


def get_open_contract_terms(snapshots: DataFrame) -> DataFrame:
    """Return the distinct terms and periods started of contracts with a non-null, non-lost status."""
    return (
        snapshots.filter(F.col("new_active_status") != labels.LOST)
        .select(
            "contract_number",
            "report_date",
            "client_number",
            F.col("created_date").alias("entry_date"),
            "system_id",
            "full_initial_payment",
            "monthly_payment",
            "upfront_days",
        )
        .distinct()
        .withColumns(
            {
                "created_day": F.dayofmonth("entry_date"),
                "raw_expected": periods_started("entry_date", "report_date"),
            }
        )
    )


def get_active_contracts(activity_log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the terms of contracts active at the previous month end and not lost at this one."""
    previously_active = (
        filter_by_report_dates(activity_log, period.previous_month_end)
        .filter(F.col("new_active_status") == labels.ACTIVE)
        .select("contract_number")
        .distinct()
    )
    return (
        get_open_contract_terms(filter_by_report_dates(activity_log, period.month_end))
        .drop("report_date")
        .join(previously_active, "contract_number")
    )
