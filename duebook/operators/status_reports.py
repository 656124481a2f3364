"""Collection status summaries by region, by grace period length and month over month."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import at_month_end, previous_month_end
from duebook.functions.money import safe_divide
from duebook.operators import grace
from duebook.period import ReportPeriod
from duebook.storage.scratch import materialise

# Maps dashboard columns to final statuses; any other status is counted in `other_status`.
_STATUS_COLUMNS = {
    "ontime": labels.ONTIME,
    "minor_delay": labels.MINOR_DELAY,
    "late_paid": labels.LATE_PAID,
    "late_unpaid": labels.LATE_UNPAID,
}
# Placeholder statuses for a month in which a contract has conflicting rows or no rows.
CONFLICTING = "Conflicting"
ABSENT = "Absent"


def pivot_status_by_region(ageing: DataFrame) -> DataFrame:
    """Count report rows by state, district and ownership, with one column per final status."""
    status = F.col("final_collection_status")
    return (
        ageing.groupBy("customer_state", "customer_district", "own_status")
        .agg(
            *(
                F.count_if(status == label).alias(name)
                for name, label in _STATUS_COLUMNS.items()
            ),
            F.count_if(~status.isin(*_STATUS_COLUMNS.values())).alias("other_status"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "unpaid_share", safe_divide(F.col("late_unpaid"), F.col("row_count"))
        )
    )


def count_unpaid_by_grace_day(
    base: DataFrame, defaulters_check: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Count the contracts that would be reported unpaid with a grace period of 0, 1, 2, ... days.

    Whether a check clears a contract does not depend on when the grace window ends. A single pass
    therefore finds each contract's clearance date, without rebuilding the report for each length.
    """
    in_window = F.col("payment_date").between(period.grace_start, period.grace_end)
    outcomes_df = grace.outcomes(base, defaulters_check.filter(in_window), period)
    cleared_on = F.when(
        grace.provisional_status() != labels.LATE_UNPAID, period.month_end
    ).when(
        F.col("final_collection_status") != labels.LATE_UNPAID, F.col("payment_date_ii")
    )
    contracts = outcomes_df.groupBy("contract_number").agg(
        F.min(cleared_on).alias("cleared_on")
    )

    cleared_counts = {
        day: F.count_if(F.col("cleared_on") <= day)
        for day in (
            period.month_end + timedelta(days) for days in range(period.grace_days + 1)
        )
    }
    scenarios = [
        F.struct(
            F.lit(days).alias("grace_days"),
            F.lit(day).alias("grace_end"),
            F.count("*").alias("contracts"),
            (F.count("*") - cleared_count).alias("unpaid_contracts"),
            (cleared_count - cleared_counts[period.month_end]).alias(
                "reprieved_contracts"
            ),
        )
        for days, (day, cleared_count) in enumerate(cleared_counts.items())
    ]
    return contracts.agg(F.array(*scenarios).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_ownership_transfers(ageing: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return contracts whose customers became owners in the month or grace window (`in_grace`)."""
    lease_term = F.col("ltoperiod")
    is_owner = F.col("own_status") == labels.OWNER
    completed_by = F.when(F.col("in_grace"), period.grace_end).otherwise(
        period.month_end
    )
    return (
        ageing.groupBy("contract_number")
        .agg(
            F.bool_or(is_owner).alias("owns"),
            (F.count_if(F.col("previous_paidperiod") >= lease_term) > 0).alias(
                "owned_before"
            ),
            F.min(F.when(is_owner, F.col("entry_date"))).alias("entry_date"),
            F.max(F.when(is_owner, lease_term)).alias("ltoperiod"),
            (F.count_if(is_owner & (F.col("paidperiod") >= lease_term)) == 0).alias(
                "in_grace"
            ),
            F.max(F.when(is_owner, lease_term - F.col("expected_paidperiod"))).alias(
                "periods_early"
            ),
        )
        .filter(F.col("owns") & ~F.col("owned_before"))
        .select(
            "contract_number",
            "entry_date",
            "ltoperiod",
            "in_grace",
            completed_by.alias("completed_by"),
            "periods_early",
        )
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count the contracts making each status transition between consecutive reports.

    Only contracts present in a month are looked up in the previous month. Exits are the previous
    month's count minus retained contracts, so every step after the first pass uses small aggregates.
    """
    monthly_status = F.col("monthly_collection_status")
    contract_count = F.col("contracts")
    status = F.when(
        F.min(monthly_status) == F.max(monthly_status), F.min(monthly_status)
    ).otherwise(CONFLICTING)
    previous_status = F.coalesce(
        at_month_end("to_status", -1, per="contract_number"), F.lit(ABSENT)
    )
    transition_keys = ("report_date", "from_status", "to_status")
    transition_counts = materialise(
        history.groupBy("contract_number", "report_date")
        .agg(status.alias("to_status"))
        .withColumn("from_status", previous_status)
        .groupBy(*transition_keys)
        .agg(F.count("*").alias("contracts"))
    )
    previous_counts = transition_counts.select(
        F.col("report_date").alias("opening_date"),
        F.col("to_status").alias("from_status"),
        contract_count,
    )
    opening_counts = (
        transition_counts.select(
            "report_date", previous_month_end("report_date").alias("opening_date")
        )
        .distinct()
        .join(previous_counts, "opening_date")
        .drop("opening_date")
    )
    retained_counts = transition_counts.filter(F.col("from_status") != ABSENT).drop(
        "to_status"
    )
    exit_counts = opening_counts.unionByName(
        retained_counts.withColumn("contracts", -contract_count)
    )
    from_status_window = Window.partitionBy("report_date", "from_status")
    return (
        transition_counts.join(opening_counts, "report_date", "left_semi")
        .unionByName(exit_counts.withColumn("to_status", F.lit(ABSENT)))
        .groupBy(*transition_keys)
        .agg(F.sum(contract_count).alias("contracts"))
        .filter(contract_count > 0)
        .withColumn(
            "share",
            safe_divide(contract_count, F.sum(contract_count).over(from_status_window)),
        )
    )
