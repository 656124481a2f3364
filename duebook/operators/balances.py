"""Balance movements between month ends and within the current open month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import next_month_end, periods_started, previous_month_end
from duebook.functions.money import to_cents, from_cents, to_money, coalesce_zero, total
from duebook.operators import arrears, payments
from duebook.operators.instalments import FIRST_INSTALMENT, get_lease_terms
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod


def compute_rollforward(activity_log: DataFrame) -> DataFrame:
    """Compute opening and closing balances of open contracts per report date and movement type."""
    report_date = F.col("report_date")
    is_first_month = report_date == F.min(report_date).over(
        Window.partitionBy("contract_number")
    )
    account_months = arrears.build_account_months(activity_log).select(
        "contract_number", report_date, "bucket", "outstanding"
    )
    # Deduplicates to one row per report date, so it is small enough to broadcast.
    calendar = activity_log.select(
        report_date, previous_month_end(report_date).alias("opened")
    )
    opening_balances = (
        account_months.filter(arrears.is_open())
        .toDF("contract_number", "opened", "bucket_before", "opening")
        .join(F.broadcast(calendar.distinct()), "opened")
    )
    opening = F.col("opening")
    closing = F.when(arrears.is_open(), F.col("outstanding"))
    was_open = F.col("bucket_before").isNotNull()
    is_open = arrears.is_open().eqNullSafe(True)
    movement = (
        F.when(~was_open, F.when(F.col("is_first"), "new").otherwise("returned"))
        .when(~is_open, F.coalesce("bucket", F.lit("missing")))
        .when(closing < opening, "paid_down")
        .when(closing == opening, "unchanged")
        .when(closing > opening, "increased")
        .otherwise("unvalued")
    )
    return (
        account_months.withColumn("is_first", is_first_month)
        .join(opening_balances, ["contract_number", "report_date"], "full")
        .filter(was_open | is_open)
        .groupBy(report_date, movement.alias("movement"))
        .agg(
            F.count("*").alias("contracts"),
            total(opening).alias("opening"),
            total(closing).alias("closing"),
        )
        .withColumn("net_change", to_money(F.col("closing") - F.col("opening")))
    )


def compute_open_month_balances(
    activity_log: DataFrame, transactions: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compute each open lease's amounts due, collections and standing for the month after `period`."""
    period_end = F.lit(period.month_end)
    open_month_end = next_month_end(F.lit(period.month_end))
    booking_date = F.col("report_date")
    paid_periods = F.col("paidperiod")
    instalment_cents = F.col("cents_due")
    repayment_totals = (
        payments.filter_repayments(transactions)
        .filter(booking_date <= open_month_end)
        .groupBy("contract_number")
        .agg(
            F.sum(F.when(booking_date <= period_end, to_cents("amount"))).alias(
                "cash_before"
            ),
            F.sum(F.when(booking_date > period_end, to_cents("amount"))).alias("cash"),
        )
    )
    accounts = arrears.build_account_months(
        filter_by_report_dates(activity_log, period.month_end)
    )

    def unpaid_as_of(day: Column) -> Column:
        last_due = F.least(periods_started("started_on", day), "ltoperiod")
        last_paid = F.greatest(paid_periods, F.lit(FIRST_INSTALMENT - 1))
        return F.greatest(last_due - last_paid, F.lit(0)) * instalment_cents

    carryover = F.least(
        F.greatest(
            coalesce_zero("cash_before") - (paid_periods - 1) * instalment_cents,
            F.lit(0),
        ),
        instalment_cents,
    )
    amounts = {
        "opening_arrears": unpaid_as_of(period_end),
        "month_due": unpaid_as_of(open_month_end) - unpaid_as_of(period_end),
        "carried": carryover,
        "collected": coalesce_zero("cash"),
        "still_owed": F.greatest(
            unpaid_as_of(open_month_end) - carryover - coalesce_zero("cash"), F.lit(0)
        ),
    }
    was_current = F.col("opening_arrears") == 0
    is_current = F.col("still_owed") == 0
    standing = (
        F.when(was_current & is_current, "up_to_date")
        .when(was_current, "slipping")
        .when(is_current, "cured")
        .otherwise("in_arrears")
    )
    return (
        accounts.filter(arrears.is_open() & paid_periods.isNotNull())
        .select("contract_number", paid_periods)
        .join(get_lease_terms(activity_log), "contract_number")
        .join(repayment_totals, "contract_number", "left")
        .select(
            "contract_number",
            *(from_cents(cents).alias(name) for name, cents in amounts.items()),
        )
        .withColumn("standing", standing)
    )
