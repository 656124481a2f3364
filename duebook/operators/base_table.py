"""The base table: monthly records for reportable contracts, before grace-window adjustments."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.operators import contract_months, monthly_rules
from duebook.period import ReportPeriod
from duebook.sources import Book

# Output columns of the base table, in published order.
BASE_COLUMNS = (
    "contract_number",
    "client_number",
    "entry_date",
    "tm_name",
    "current_agent_id",
    "customer_name",
    "system_id",
    "full_initial_payment",
    "monthly_payment",
    "upfront_days",
    "prev_exp_pp",
    "expected_paidperiod",
    "previous_paidperiod",
    "ltoperiod",
    "paidperiod",
    "total_days_activated",
    "last_status_update",
    "next_status_update",
    "days_deficit",
    "exp_payment_date",
    "previous_payment_date",
    "payment_count",
    "total_charged_amount",
    "payment_date",
    "next_payment_date",
    "payment_status",
    "current_payment_status",
    "advanced_status",
    "owed_period",
    "customer_state",
    "customer_district",
    "agent_district",
    "total_advance",
    "cur_advance_count",
    "curr_month_collection",
    "prev_collection_curr_month",
    "overdue_payment",
    "collection_interval",
    "total_incentive_collection",
    "current_for_advance",
    "monthly_collection_status",
)


def build_base_table(book: Book, period: ReportPeriod) -> DataFrame:
    """Build one month's deduplicated base table: one row per contract unless its sources conflict."""
    return _apply_monthly_rules(
        contract_months.build_month_records(book, period), BASE_COLUMNS
    )


def base_history(book: Book, months: Collection[date] | None = None) -> DataFrame:
    """Build the base table for the given months (all by default), with a `report_date` column."""
    return _apply_monthly_rules(
        contract_months.build_history_records(book, months),
        ("report_date", *BASE_COLUMNS),
    )


def _apply_monthly_rules(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply the monthly rules and return the distinct rows of `columns`.

    The amounts are derived from the other output columns, so rows can be deduplicated before they
    are computed. This also keeps the generated code for each stage small enough for the JVM to compile.
    """
    classified = monthly_rules.classify(records)
    projected = classified.selectExpr(
        *(name for name in classified.columns if name in columns)
    )
    return monthly_rules.value(projected.distinct()).selectExpr(*columns)
