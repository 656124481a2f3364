"""Ledger time series: account statements, grace-window payments and daily collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import hour_index, previous_month_end
from duebook.functions.money import (
    to_cents,
    from_cents,
    to_money,
    coalesce_zero,
    total,
    integer_divide,
)
from duebook.functions.spread import KeyPartitioner
from duebook.functions.terms import is_booked_late, is_repayment, payment_day
from duebook.operators import payments
from duebook.operators.arrears import build_account_months
from duebook.operators.register import with_registered
from duebook.operators.running import (
    SMALL_GROUP_ROWS,
    find_skewed_keys,
    with_preceding_aggregates,
)
from duebook.period import GRACE_DAYS
from duebook.storage.scratch import materialise

# Window sizes, in days, for the moving totals of daily collections.
MOVING_WINDOW_DAYS = (7, 30)


def statements(
    transactions: DataFrame, small_account_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Build account statements with one entry per contract and timestamp, and a running total.

    Accounts with more than `small_account_rows` transactions are totalled in parallel hourly blocks.
    """
    contract = F.col("contract_number")
    payment_ts = F.col("payment_date")
    valid_transactions = transactions.filter(
        contract.isNotNull() & payment_ts.isNotNull()
    )
    skewed_keys = find_skewed_keys(
        valid_transactions, "contract_number", small_account_rows
    )
    is_skewed = contract.isin(skewed_keys)
    partitioner = KeyPartitioner.sized_for(transactions)
    # Non-skewed accounts need no pre-aggregation, so a single shuffle is enough.
    small_statements = _with_running_total(
        _aggregate_ledger_entries(
            partitioner(valid_transactions.filter(~is_skewed), contract)
        ),
        None,
    )
    if not skewed_keys:
        return small_statements
    # Materialise because these entries feed both the hourly totals and the offsets between hours.
    skewed_entries = materialise(
        _aggregate_ledger_entries(valid_transactions.filter(is_skewed))
    )
    return small_statements.unionByName(
        _with_running_total(skewed_entries, hour_index(payment_ts))
    )


def _aggregate_ledger_entries(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("contract_number", "payment_date").agg(
        F.count("*").alias("transactions"),
        coalesce_zero(F.sum(to_cents("amount"))).alias("cents"),
    )


def _with_running_total(entries: DataFrame, block: Column | None) -> DataFrame:
    contract = F.col("contract_number")
    payment_ts = F.col("payment_date")
    return with_preceding_aggregates(
        entries,
        per=["contract_number"],
        order=[payment_ts],
        block=block,
        sums={"entries_before": F.lit(1), "cents_before": F.col("cents")},
        maxima={"previous_day": payment_day()},
    ).select(
        contract,
        payment_ts,
        (F.col("entries_before") + 1).alias("entry_no"),
        "transactions",
        from_cents(F.col("cents")).alias("amount"),
        from_cents(F.col("cents_before") + F.col("cents")).alias("running_total"),
        F.datediff(payment_day(), "previous_day").alias("days_since_previous"),
    )


def aggregate_grace_window_payments(
    transactions: DataFrame, activity_log: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Aggregate grace-window repayments per contract and month, with the periods they cover."""
    price = F.col("monthly_payment")
    prices = build_account_months(activity_log).select(
        "contract_number", F.col("report_date").alias("dues_month"), price
    )
    periods_covered = F.when(
        price > 0, F.greatest(integer_divide(F.col("amount"), price), F.lit(0))
    )
    return (
        payments.filter_repayments(transactions)
        .filter(F.dayofmonth(payment_day()) <= grace_days)
        .groupBy(
            "contract_number", previous_month_end(payment_day()).alias("dues_month")
        )
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            F.max(payment_day()).alias("last_payment_date"),
        )
        .join(prices, ["contract_number", "dues_month"], "left")
        .withColumn("periods_covered", periods_covered)
        .drop("monthly_payment")
    )


def compute_daily_trend(transactions: DataFrame, contract_base: DataFrame) -> DataFrame:
    """Compute collections per state and calendar day, with moving and month-to-date totals."""
    paid_on = F.col("paid_on")
    daily_totals = (
        payments.aggregate_daily_totals(transactions.filter(is_repayment()))
        .transform(with_registered, contract_base, "customer_state")
        .groupBy("customer_state", F.col("payment_day").alias("paid_on"))
        .agg(F.sum("payments").alias("payments"), total("amount").alias("amount"))
    )
    # Fill date gaps by generating a zero row for each day until the state's next payment day.
    next_paid_on = F.lead(paid_on).over(
        Window.partitionBy("customer_state").orderBy(paid_on)
    )
    gap_days = F.coalesce(F.datediff(next_paid_on, paid_on) - 1, F.lit(0))
    is_gap_day = F.col("offset") > 0
    filled_totals = (
        daily_totals.withColumn("empty_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "customer_state",
            F.date_add(paid_on, "offset").alias("payment_day"),
            F.when(is_gap_day, 0).otherwise(F.col("payments")).alias("payments"),
            F.when(is_gap_day, 0).otherwise(F.col("amount")).alias("amount"),
        )
    )
    day_window = Window.partitionBy("customer_state").orderBy("payment_day")
    windows = {
        f"amount_{days}d": day_window.rowsBetween(1 - days, 0)
        for days in MOVING_WINDOW_DAYS
    }
    windows["month_to_date"] = day_window.partitionBy(
        "customer_state", F.last_day("payment_day")
    )
    return filled_totals.withColumns(
        {
            name: to_money(F.sum("amount").over(window))
            for name, window in windows.items()
        }
    )


def aggregate_agent_daily_collections(
    transactions: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Aggregate repayments per collecting agent and payment day, counting those booked late.

    Few payments share a contract and day, so map-side aggregation would only waste memory.
    Pooled accounts are partitioned by day and reduced to one row per day before the register join.
    """
    partitioner = KeyPartitioner.sized_for(transactions)
    register = partitioner(contract_base, "contract_number")
    return (
        transactions.filter(is_repayment() & F.col("payment_date").isNotNull())
        .withColumns({"payment_day": payment_day(), "is_late": is_booked_late()})
        .transform(partitioner, "contract_number", "payment_day")
        .groupBy("contract_number", "payment_day")
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            F.count_if("is_late").alias("booked_late"),
        )
        .transform(partitioner, "contract_number")
        .transform(with_registered, register, "current_agent_id")
        .transform(partitioner, "current_agent_id", "payment_day")
        .transform(combine_agent_days)
    )


def combine_agent_days(days: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per agent and day."""
    return days.groupBy("current_agent_id", "payment_day").agg(
        F.sum("payments").alias("payments"),
        total("amount").alias("amount"),
        F.sum("booked_late").alias("booked_late"),
    )
