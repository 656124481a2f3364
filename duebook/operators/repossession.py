"""Repossession outcomes: reinstated contracts and units re-leased under a new contract."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.money import to_cents, from_cents, coalesce_zero
from duebook.functions.terms import is_repayment, payment_day
from duebook.operators import contract_months, grace, monthly_rules
from duebook.operators.arrears import build_account_months
from duebook.operators.base_table import BASE_COLUMNS
from duebook.operators.restatement import filter_book_to_contracts
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod
from duebook.sources import Book
from duebook.storage.scratch import materialise

_STATUS_COLUMN = "current_payment_status"


def find_reinstatements(
    repossessions: DataFrame, activity_log: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return contracts reinstated by month end, with `first_repossessed` and `active_again` dates."""
    repossessed_snapshots = activity_log.filter(F.col("status") == labels.REPOSSESSED)
    first_repossessions = (
        repossessions.select("contract_number", "repossessed_date")
        .union(repossessed_snapshots.select("contract_number", "report_date"))
        .groupBy("contract_number")
        .agg(F.min("repossessed_date").alias("first_repossessed"))
    )
    report_date = F.col("report_date")
    return (
        _filter_active(activity_log)
        .filter(report_date <= period.month_end)
        .select("contract_number", report_date)
        .distinct()
        .join(first_repossessions, "contract_number")
        .filter(report_date > F.col("first_repossessed"))
        .groupBy("contract_number", "first_repossessed")
        .agg(F.min(report_date).alias("active_again"))
    )


def classify_as_forgiven(
    book: Book, defaulters_check: DataFrame, contracts: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the report rows of `contracts`, reclassified as if they were forgiven.

    Forgiven contracts may have a revised anniversary on their original cycle. The result also has
    the columns of `contracts` and `final_status_before`, the status before reclassification.
    """
    records = contract_months.build_month_records(
        filter_book_to_contracts(book, contracts), period
    )
    default_df = monthly_rules.classify(records).withColumn(
        "usual_status", F.col(_STATUS_COLUMN)
    )
    forgiven_df = monthly_rules.with_payment_status(
        default_df.withColumn("forgiven", F.lit(True))
    )
    output_columns = [name for name in forgiven_df.columns if name in BASE_COLUMNS]
    base = (
        forgiven_df.select(*output_columns, "usual_status")
        .distinct()
        .join(contracts, "contract_number")
    )
    closing_snapshots = filter_by_report_dates(book.activity_log, period.month_end)
    checked_df = grace.with_post_check_values(
        grace.with_checks_and_status(base, defaulters_check, closing_snapshots)
    )

    def compute_outcome(df: DataFrame, **column_mapping: str) -> DataFrame:
        df = df.withColumns(
            {target: F.col(source) for target, source in column_mapping.items()}
        )
        return grace.with_outcome(monthly_rules.value(df), period.grace_end)

    before_df = compute_outcome(
        checked_df, lenient_status=_STATUS_COLUMN, current_payment_status="usual_status"
    )
    return compute_outcome(
        before_df,
        final_status_before="final_collection_status",
        current_payment_status="lenient_status",
    )


def compute_recoveries(
    repossessions: DataFrame, activity_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each contract's latest repossession with its balance, next contract and recovery."""
    contract = F.col("contract_number")
    repossessed_date = F.col("repossessed_date")
    latest_repossessions = materialise(
        repossessions.dropna(subset=["contract_number", "repossessed_date"])
        .groupBy(contract, repossessed_date)
        .agg(F.min(F.nullif("system_id", F.lit(""))).alias("system_id"))
        .groupBy(contract)
        .agg(F.max(F.struct(repossessed_date, "system_id")).alias("latest"))
        .select(contract, "latest.*")
    )
    balances = (
        build_account_months(activity_log)
        .join(latest_repossessions, "contract_number")
        .filter(F.col("report_date") < repossessed_date)
        .groupBy(contract)
        .agg(F.max_by("outstanding", "report_date").alias("balance"))
    )
    active_df = _filter_active(activity_log)
    last_active = active_df.groupBy(contract).agg(
        F.max("report_date").alias("last_active")
    )
    # A snapshot counts as a new lease for any repossession on or before this date.
    cutoff_date = F.least(F.date_sub("report_date", 1), "created_date")
    lease = F.struct("report_date", contract)
    dated_leases = active_df.filter(F.col("created_date").isNotNull())
    is_reinstated = F.col("last_active") > repossessed_date
    new_lease = F.col("from_then_on.contract_number")
    outcome = (
        F.when(is_reinstated, "returned")
        .when(new_lease.isNotNull(), "re_leased")
        .otherwise("idle")
    )
    outcomes_df = materialise(
        _with_aggregate_since_repossession(
            latest_repossessions, dated_leases, "system_id", cutoff_date, F.min, lease
        )
        .join(balances, "contract_number", "left")
        .join(last_active, "contract_number", "left")
        .select(
            *latest_repossessions.columns,
            "balance",
            outcome.alias("outcome"),
            F.when(is_reinstated, contract).otherwise(new_lease).alias("next_contract"),
        )
    )
    is_unit_payment = is_repayment() | (
        F.col("payment_classification") == labels.INITIAL_PAYMENT
    )
    unit_payments = transactions.filter(is_unit_payment).withColumn(
        "next_contract", contract
    )
    return _with_aggregate_since_repossession(
        outcomes_df,
        unit_payments,
        "next_contract",
        payment_day(),
        F.sum,
        to_cents("amount"),
    ).select(
        *outcomes_df.columns,
        from_cents(coalesce_zero("from_then_on")).alias("recovered"),
    )


def _filter_active(activity_log: DataFrame) -> DataFrame:
    return activity_log.filter(F.col("new_active_status") == labels.ACTIVE)


def _with_aggregate_since_repossession(
    repossessions: DataFrame,
    events: DataFrame,
    key: str,
    event_date: Column,
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add `from_then_on`: `agg_func` of `value` over a key's events on or after `repossessed_date`.

    Both sides are first reduced to one row per key and day to avoid join fan-out on skewed keys.
    """
    join_keys = [key, "repossessed_date"]
    lookup_keys = repossessions.select(*join_keys).dropna().distinct()
    latest_first_window = Window.partitionBy(key).orderBy(F.desc("repossessed_date"))
    aggregated_df = (
        events.groupBy(key, event_date.alias("repossessed_date"))
        .agg(agg_func(value).alias("value"))
        .join(lookup_keys.select(key).distinct(), key, "left_semi")
        .unionByName(lookup_keys, allowMissingColumns=True)
        .select(
            *join_keys,
            agg_func("value").over(latest_first_window).alias("from_then_on"),
        )
        .distinct()
    )
    return repossessions.join(aggregated_df, join_keys, "left")
