"""Instalment schedules on each lease's original cycle, and FIFO allocation of payments to them.

All instalments of a lease have the same amount, so dividing cumulative receipts by that amount
gives the instalments covered by each day's cash. This avoids joining payments to instalments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import add_periods, month_index
from duebook.functions.money import (
    to_cents,
    from_cents,
    coalesce_zero,
    safe_divide,
    total,
    integer_divide,
)
from duebook.functions.terms import classify_delay, is_lease, payment_day
from duebook.operators import arrears, payments
from duebook.operators.register import with_registered
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod
from duebook.storage.scratch import materialise

# The down payment covers period 1, so instalment numbers start at 2.
FIRST_INSTALMENT = 2


def get_lease_terms(activity_log: DataFrame) -> DataFrame:
    """Return the start date, term length and instalment amount of every lease with instalments."""
    return (
        activity_log.filter(is_lease())
        .groupBy("contract_number")
        .agg(
            F.min("created_date").alias("started_on"),
            F.max("ltoperiod").alias("ltoperiod"),
            F.max("monthly_payment").alias("amount_due"),
        )
        .filter(
            F.col("started_on").isNotNull()
            & (F.col("ltoperiod") >= FIRST_INSTALMENT)
            & (F.col("amount_due") > 0)
        )
        .withColumn("cents_due", to_cents("amount_due"))
    )


def _due_date() -> Column:
    return add_periods("started_on", F.col("instalment_no") - 1)


def _cumulative_due_cents(instalment_no: Column) -> Column:
    """Return the cumulative amount due, in cents, up to and including `instalment_no`."""
    return (instalment_no - 1) * F.col("cents_due")


def _last_settled_period(paid_cents: Column) -> Column:
    """Return the last period fully covered by `paid_cents`, or 1 if no instalment is settled."""
    periods = integer_divide(paid_cents, F.col("cents_due")) + 1
    return F.least(periods, "ltoperiod").cast("int")


def _explode_instalments(leases: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode to one row per instalment from `first` to `last`, with its number and due date."""
    instalment_numbers = F.when(first <= last, F.sequence(first, last))
    return leases.withColumn("instalment_no", F.explode(instalment_numbers)).withColumn(
        "due_date", _due_date()
    )


def _aggregate_daily_receipts(transactions: DataFrame) -> DataFrame:
    """Sum the cents received per contract and day, reducing a pooled account to one row a day."""
    return (
        payments.filter_receipts(transactions)
        .groupBy("contract_number", payment_day().alias("payment_day"))
        .agg(F.sum(to_cents("amount")).alias("cash"))
    )


def _compute_cumulative_receipts(transactions: DataFrame) -> DataFrame:
    """Compute each contract's cumulative cents received before and through each payment day."""
    daily_window = Window.partitionBy("contract_number").orderBy("payment_day")
    running_total = F.sum("cash").over(
        daily_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_payment_day = F.lead("payment_day").over(daily_window)
    return (
        _aggregate_daily_receipts(transactions)
        .withColumns(
            {"cash_through": running_total, "next_payment_day": next_payment_day}
        )
        .withColumn("cash_before", F.col("cash_through") - F.col("cash"))
    )


def build_schedule(terms: DataFrame) -> DataFrame:
    """Build the instalment schedule for the leases in `terms`, with the cumulative amount due."""
    return _explode_instalments(
        terms, F.lit(FIRST_INSTALMENT), F.col("ltoperiod")
    ).select(
        "contract_number",
        "instalment_no",
        "due_date",
        "amount_due",
        from_cents(_cumulative_due_cents(F.col("instalment_no"))).alias(
            "cumulative_due"
        ),
    )


def compute_settlement(
    terms: DataFrame, transactions: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return each instalment's settlement date (null if unsettled), days late and outcome."""
    first_instalment = _last_settled_period(coalesce_zero("cash_before")) + 1
    last_settled = F.col("settled")
    # The row for a lease's last payment day also generates the instalments that were never settled.
    last_instalment = F.when(
        F.col("next_payment_day").isNull(), F.col("ltoperiod")
    ).otherwise(last_settled)
    settled_date = F.when(F.col("instalment_no") <= last_settled, F.col("payment_day"))
    days_late = F.datediff(settled_date, "due_date")
    unsettled_outcome = F.when(
        F.col("due_date") <= period.month_end, labels.UNPAID
    ).otherwise(labels.NOT_DUE)
    return (
        terms.join(
            _compute_cumulative_receipts(transactions), "contract_number", "left"
        )
        .withColumn("settled", _last_settled_period(coalesce_zero("cash_through")))
        .transform(_explode_instalments, first_instalment, last_instalment)
        .select(
            "contract_number",
            "instalment_no",
            "due_date",
            settled_date.alias("settled_date"),
            days_late.alias("days_late"),
            F.coalesce(classify_delay(days_late), unsettled_outcome).alias("outcome"),
        )
    )


def _split_receipts_by_instalment(
    terms: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Split daily receipts at instalment boundaries; unallocated cash has a null `instalment_no`.

    Cash beyond the last instalment goes to an overflow slot with no upper bound.
    """
    slot = F.col("slot")
    cash_before = F.col("cash_before")
    cash_through = F.col("cash_through")
    slots = F.sequence(
        _last_settled_period(cash_before) + 1, _last_settled_period(cash_through) + 1
    )
    upper_bound = F.least(cash_through, _cumulative_due_cents(F.col("instalment_no")))
    lower_bound = F.greatest(cash_before, _cumulative_due_cents(slot - 1))
    return (
        _compute_cumulative_receipts(transactions)
        .join(terms, "contract_number", "left")
        .withColumn("slot", F.explode_outer(slots))
        .withColumn("instalment_no", F.when(slot <= F.col("ltoperiod"), slot))
        .withColumns(
            {
                "allocated": from_cents(upper_bound - lower_bound),
                "due_date": _due_date(),
            }
        )
        .filter(upper_bound > lower_bound)
    )


def allocate_payments(terms: DataFrame, transactions: DataFrame) -> DataFrame:
    """Allocate daily receipts to instalments, labelled overdue, current, advance or unallocated."""
    months_ahead = month_index("due_date") - month_index("payment_day")
    allocation_kind = (
        F.when(months_ahead < 0, "overdue")
        .when(months_ahead == 0, "current")
        .when(months_ahead > 0, "advance")
        .otherwise("unallocated")
    )
    return _split_receipts_by_instalment(terms, transactions).select(
        "contract_number",
        "payment_day",
        "instalment_no",
        "allocated",
        allocation_kind.alias("kind"),
    )


def collection_efficiency(
    terms: DataFrame,
    transactions: DataFrame,
    contract_base: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Compute the amount due and the share collected by month end, per due month and state."""
    terms_with_state = with_registered(terms, contract_base, "customer_state")
    instalments_due = _explode_instalments(
        terms_with_state, F.lit(FIRST_INSTALMENT), F.col("ltoperiod")
    ).select("due_date", "customer_state", "amount_due")
    allocations = _split_receipts_by_instalment(terms_with_state, transactions).select(
        "due_date", "customer_state", "payment_day", "allocated"
    )
    is_paid_in_time = F.col("payment_day") <= F.col("due_month")
    return (
        instalments_due.unionByName(allocations, allowMissingColumns=True)
        .filter(F.col("due_date") <= period.month_end)
        .withColumn("due_month", F.last_day("due_date"))
        .groupBy("due_month", "customer_state")
        .agg(
            F.count("amount_due").alias("instalments"),
            total("amount_due").alias("amount_due"),
            total(F.when(is_paid_in_time, F.col("allocated"))).alias(
                "collected_in_time"
            ),
            total(F.when(~is_paid_in_time, F.col("allocated"))).alias(
                "collected_later"
            ),
        )
        .withColumn(
            "efficiency", safe_divide(F.col("collected_in_time"), F.col("amount_due"))
        )
    )


def compute_first_instalment_defaults(
    terms: DataFrame,
    transactions: DataFrame,
    contract_base: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Compute each agent's share of leases whose first instalment was unpaid for a whole period."""
    deadline = add_periods("started_on", FIRST_INSTALMENT)
    cents_paid_by_deadline = coalesce_zero(
        F.sum(F.when(F.col("payment_day") <= deadline, F.col("cash")))
    )
    agent_counts = materialise(
        terms.filter(deadline <= period.month_end)
        .transform(with_registered, contract_base, "current_agent_id")
        .join(_aggregate_daily_receipts(transactions), "contract_number", "left")
        .groupBy("contract_number", "current_agent_id", "cents_due")
        .agg((cents_paid_by_deadline < F.col("cents_due")).alias("defaulted"))
        .groupBy("current_agent_id")
        .agg(
            F.count("*").alias("contracts"), F.count_if("defaulted").alias("defaulted")
        )
    )
    overall_rate = agent_counts.select(
        safe_divide(F.sum("defaulted"), F.sum("contracts"))
    ).scalar()
    default_rate = safe_divide(F.col("defaulted"), F.col("contracts"))
    return agent_counts.withColumns(
        {
            "default_rate": default_rate,
            "relative_rate": safe_divide(default_rate, overall_rate),
        }
    )


def compute_receivables_maturity(
    activity_log: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Sum unpaid instalments of open leases by due month and bucket; arrears count as due now."""
    open_accounts = (
        arrears.build_account_months(
            filter_by_report_dates(activity_log, period.month_end)
        )
        .filter(arrears.is_open() & F.col("paidperiod").isNotNull())
        .select("contract_number", "bucket", "paidperiod")
    )
    first_unpaid = F.greatest(F.col("paidperiod") + 1, F.lit(FIRST_INSTALMENT))
    due_month = F.greatest(F.last_day("due_date"), F.lit(period.month_end))
    return (
        get_lease_terms(activity_log)
        .join(open_accounts, "contract_number")
        .transform(_explode_instalments, first_unpaid, F.col("ltoperiod"))
        .groupBy(due_month.alias("due_month"), "bucket")
        .agg(
            F.count("*").alias("instalments"),
            F.count_distinct("contract_number").alias("contracts"),
            total("amount_due").alias("amount_due"),
        )
    )
