"""Audits of the monthly report: excluded contracts, join fan-out and overcredited incentives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.joins import union_all
from duebook.functions.money import to_money, coalesce_zero, safe_divide, total
from duebook.functions.terms import is_lease
from duebook.operators import grace, payments, register
from duebook.operators.running import with_preceding_aggregates
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod
from duebook.sources import Book
from duebook.storage.scratch import materialise

SAMPLE_PERCENT = 2
MIN_SAMPLE_SIZE = 10
# Split the 64-bit hash range into 2 ** 10 buckets so that no single task sorts a whole stratum.
_SAMPLE_BUCKET_BITS = 10


def find_exclusion_reasons(
    activity_log: DataFrame, contract_base: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the first inclusion criterion each known contract fails, or `reported` if none."""
    is_current_month = F.col("report_date") == period.month_end
    is_previous_month = F.col("report_date") == period.previous_month_end
    active_status = F.col("new_active_status")
    # Exclusion reasons in priority order. One applies if no row of the contract meets its condition.
    contract_criteria = {
        "not_in_base": F.lit(True),
        "not_lease": is_lease(),
        "not_started": is_lease() & (F.col("created_date") <= period.month_end),
    }
    snapshot_criteria = {
        "no_current_snapshot": is_current_month,
        "lost": is_current_month & (active_status != labels.LOST),
        "no_previous_snapshot": is_previous_month,
        "not_active_before": is_previous_month & (active_status == labels.ACTIVE),
    }
    contract_flags, snapshot_flags = (
        df.groupBy("contract_number").agg(
            *(
                F.bool_or(condition).alias(f"escapes_{name}")
                for name, condition in criteria.items()
            )
        )
        for df, criteria in (
            (contract_base, contract_criteria),
            (activity_log, snapshot_criteria),
        )
    )
    exclusion_reasons = (
        F.when(~F.col(f"escapes_{name}").eqNullSafe(True), name)
        for name in (*contract_criteria, *snapshot_criteria)
    )
    return contract_flags.join(snapshot_flags, "contract_number", "full").select(
        "contract_number",
        F.coalesce(*exclusion_reasons, F.lit("reported")).alias("outcome"),
    )


def compare_carry_rules(
    base: DataFrame,
    defaulters_check: DataFrame,
    activity_log: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Compare report outcomes under the default and strict carry rules.

    Both are computed on the same row because report rows have no unique key to join on.
    """
    closing_snapshots = filter_by_report_dates(activity_log, period.month_end)
    checked_df = grace.with_checks_and_status(base, defaulters_check, closing_snapshots)
    strict_values = grace.with_post_check_values(
        checked_df, grace.strictly_carried_periods
    )
    strict_outcomes = grace.with_outcome(
        strict_values, period.grace_end
    ).withColumnsRenamed(
        {
            "paidperiod_ii": "staged_periods",
            "own_status": "staged_own_status",
            "final_collection_status": "staged_final_status",
        }
    )
    periods_match = F.col("paidperiod_ii").eqNullSafe(F.col("staged_periods"))
    return (
        grace.with_outcome(
            grace.with_post_check_values(strict_outcomes), period.grace_end
        )
        .groupBy(
            "own_status",
            "final_collection_status",
            "staged_own_status",
            "staged_final_status",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("contract_number").alias("contracts"),
            F.count_if(~periods_match).alias("period_differences"),
        )
    )


def audit_join_fan_out(
    base: DataFrame, book: Book, defaulters_check: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return contracts with multiple report rows, their source row counts and excess incentive.

    Report row counts are derived by multiplication, which avoids running the expensive fan-out.
    """
    join_inputs = {
        "current_snapshots": filter_by_report_dates(
            book.activity_log, period.month_end
        ),
        "previous_snapshots": filter_by_report_dates(
            book.activity_log, period.previous_month_end
        ),
        "directory_rows": register.build_contract_directory(book.contract_base, period),
        "payment_groups": payments.build_payment_rollup(
            book.daily_transactions, book.contract_base, period
        ),
        "forgiven_rows": book.forgiven_contracts.selectExpr(
            "contractnumber AS contract_number"
        ),
        "grace_rows": defaulters_check,
    }
    tagged_inputs = (
        df.select("contract_number", F.lit(name).alias("cause"))
        for name, df in join_inputs.items()
    )
    input_counts = (
        union_all(tagged_inputs)
        .groupBy("contract_number")
        .agg(*(F.count_if(F.col("cause") == name).alias(name) for name in join_inputs))
    )
    fan_out = F.col("current_snapshots") * F.greatest("grace_rows", F.lit(1))
    return (
        base.groupBy("contract_number")
        .agg(
            F.count("*").alias("base_rows"),
            total("total_incentive_collection").alias("incentive"),
            F.max(coalesce_zero("total_incentive_collection")).alias("largest"),
        )
        .join(input_counts, "contract_number")
        .select(
            "contract_number",
            (F.col("base_rows") * fan_out).alias("report_rows"),
            "base_rows",
            *join_inputs,
            to_money(F.col("incentive") * fan_out - F.col("largest")).alias(
                "excess_incentive"
            ),
        )
        .filter(F.col("report_rows") > 1)
    )


def find_overcredits(base: DataFrame) -> DataFrame:
    """Return rows whose incentive exceeds the month's collections plus earlier prepayments."""
    backed_amount = to_money(
        coalesce_zero("total_charged_amount")
        + coalesce_zero("prev_collection_curr_month")
    )
    return (
        base.select(
            "contract_number",
            "current_agent_id",
            "total_incentive_collection",
            backed_amount.alias("backed_amount"),
            to_money(F.col("total_incentive_collection") - backed_amount).alias(
                "overcredit"
            ),
            F.col("payment_count").eqNullSafe(1).alias("single_payment"),
        )
        .filter(F.col("overcredit") > 0)
        .distinct()
    )


def draw_stratified_sample(ageing: DataFrame, seed: int) -> DataFrame:
    """Draw an exact-size random sample of contracts, stratified by final status, with weights.

    Contracts are ranked by a hash of `seed` and the contract number, and the lowest hashes in each
    stratum are selected, so the sample is independent of row order and duplicate rows.
    """
    contracts = materialise(
        ageing.groupBy("contract_number").agg(
            F.min("final_collection_status").alias("stratum")
        )
    )
    size = F.col("stratum_size")
    quota = F.least(
        size, F.greatest(F.ceil(size * SAMPLE_PERCENT / 100), F.lit(MIN_SAMPLE_SIZE))
    )
    # Safe to broadcast: one row per final status, and the rules produce at most six.
    strata = F.broadcast(
        contracts.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    )
    sample_hash = F.xxhash64(F.lit(seed), "contract_number")
    ranked_df = with_preceding_aggregates(
        contracts,
        per=["stratum"],
        order=[sample_hash, "contract_number"],
        block=F.shiftright(sample_hash, 64 - _SAMPLE_BUCKET_BITS),
        sums={"lower_lots": F.lit(1)},
    )
    return (
        ranked_df.join(strata, "stratum")
        .filter(F.col("lower_lots") < quota)
        .select(
            "contract_number", "stratum", size, safe_divide(size, quota).alias("weight")
        )
    )
