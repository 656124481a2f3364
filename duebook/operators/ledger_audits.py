"""Ledger audits for unmatched, duplicate, refunded and uncredited payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import at_month_end, month_index
from duebook.functions.money import to_money, coalesce_zero, total
from duebook.functions.spread import KeyPartitioner
from duebook.functions.terms import payment_day
from duebook.operators import payments
from duebook.operators.arrears import build_account_months
from duebook.operators.running import with_preceding_aggregates
from duebook.period import ReportPeriod
from duebook.storage.scratch import materialise

# A repeat payment of the same amount within this interval is treated as an accidental duplicate.
DOUBLE_PAYMENT_GAP = timedelta(seconds=600)
# Maximum age of a repayment that a refund can reverse.
REFUND_LOOKBACK = timedelta(hours=720)


def reconcile_grace_checks(
    transactions: DataFrame, defaulters_check: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compare each contract's last grace payment date between the grace checks and the ledger."""
    check_summary = (
        defaulters_check.filter(F.col("contract_number").isNotNull())
        .groupBy("contract_number")
        .agg(
            F.count("*").alias("check_rows"), F.max("payment_date").alias("check_date")
        )
    )
    ledger_summary = (
        payments.filter_grace_window_payments(
            payments.filter_repayments(transactions), period
        )
        .groupBy("contract_number")
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            F.max(payment_day()).alias("ledger_date"),
        )
    )
    check_date = F.col("check_date")
    ledger_date = F.col("ledger_date")
    finding = (
        F.when(check_date.eqNullSafe(ledger_date), "agrees")
        .when(check_date.isNull(), "missing_in_check")
        .when(ledger_date.isNull(), "missing_in_ledger")
        .otherwise("date_differs")
    )
    return check_summary.join(ledger_summary, "contract_number", "full").select(
        "contract_number",
        *(
            coalesce_zero(name).alias(name)
            for name in ("check_rows", "payments", "amount")
        ),
        check_date,
        ledger_date,
        finding.alias("finding"),
    )


def reconcile_snapshots(activity_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return contract-months where collected and credited amounts differ by an instalment or more."""
    instalment = F.col("monthly_payment")
    difference = F.col("difference")
    periods_gained = F.col("paidperiod") - at_month_end(
        "paidperiod", -1, per="contract_number"
    )
    finding = F.when(difference > 0, "cash_not_credited").otherwise(
        "credit_without_cash"
    )
    return (
        build_account_months(activity_log)
        .join(
            payments.aggregate_monthly_totals(transactions),
            ["contract_number", "report_date"],
            "left",
        )
        .withColumn("periods_gained", periods_gained)
        .withColumns(
            {
                "credited": to_money(F.col("periods_gained") * instalment),
                "collected": coalesce_zero("amount"),
            }
        )
        .withColumn("difference", to_money(F.col("collected") - F.col("credited")))
        .filter((instalment > 0) & (F.abs(difference) >= instalment))
        .select(
            "contract_number",
            "report_date",
            "periods_gained",
            "credited",
            "collected",
            difference,
            finding.alias("finding"),
        )
    )


def find_unmatched_payments(
    transactions: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Aggregate payments with a null or unregistered contract number, per number and month.

    Only monthly totals are joined to the register. This requires an outer join: Spark would push an
    anti join below the aggregation, then shuffle and sort every payment, with all of a pooled
    account's payments in a single task.
    """
    contract_number = F.col("contract_number")
    partitioner = KeyPartitioner.sized_for(transactions)
    registered_contracts = (
        partitioner(contract_base, contract_number).select(contract_number).distinct()
    )
    return (
        transactions.groupBy(contract_number, "report_date")
        .agg(
            F.when(contract_number.isNull(), "no_contract")
            .otherwise("unknown_contract")
            .alias("reason"),
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            F.min(payment_day()).alias("first_payment_date"),
            F.max(payment_day()).alias("last_payment_date"),
        )
        .transform(partitioner, contract_number)
        .join(
            registered_contracts.withColumn("registered", F.lit(True)),
            "contract_number",
            "left",
        )
        .filter(F.col("registered").isNull())
        .drop("registered")
    )


def double_payments(transactions: DataFrame) -> DataFrame:
    """Return repayments that are duplicated or repeated within minutes, with the excess amount.

    The window is partitioned by day to distribute a pooled account over many tasks. A payment made
    just before midnight is also copied to the next day, where it only serves as a predecessor.
    """
    paid_at = F.col("payment_date")
    copies = F.col("copies")
    partition_days = F.array_distinct(
        F.array(payment_day(), (paid_at + DOUBLE_PAYMENT_GAP).cast("date"))
    )
    day_window = Window.partitionBy("contract_number", "amount", "day").orderBy(paid_at)
    previous_paid_at = F.lag(paid_at).over(day_window)
    excess_copies = F.when(F.col("previous_at").isNull(), copies - 1).otherwise(copies)
    return (
        payments.filter_receipts(transactions)
        .groupBy("contract_number", paid_at, "amount")
        .agg(F.count("*").alias("copies"))
        .withColumn("day", F.explode(partition_days))
        .withColumn(
            "previous_at",
            F.when(paid_at <= previous_paid_at + DOUBLE_PAYMENT_GAP, previous_paid_at),
        )
        .filter((F.col("day") == payment_day()) & (excess_copies > 0))
        .withColumn("excess_amount", to_money(F.col("amount") * excess_copies))
        .drop("day")
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Return every refund with the time of its latest matching repayment, if any.

    A match has the same contract and absolute amount and falls within `REFUND_LOOKBACK`. Refunds
    and their candidates are small and are materialised so that the ledger is scanned only twice.
    """
    refunds = materialise(
        transactions.filter(F.col("payment_classification") == labels.REFUND).select(
            "contract_number", "payment_date", "amount", F.abs("amount").alias("size")
        )
    )
    join_keys = ["contract_number", "size", "payment_date"]
    event_time = F.col("payment_date")
    is_refund = F.col("is_refund")
    refund_keys = refunds.select(*join_keys).dropna()
    timeline = materialise(
        refund_keys.withColumn("is_refund", F.lit(True))
        .union(
            _find_candidate_repayments(refund_keys, transactions).select(
                *join_keys, F.lit(False)
            )
        )
        .distinct()
    )
    matches = (
        with_preceding_aggregates(
            timeline,
            per=["contract_number", "size"],
            order=[event_time, is_refund],
            block=payment_day(),
            maxima={"matched_at": F.when(~is_refund, event_time)},
        )
        .filter(is_refund & (event_time <= F.col("matched_at") + REFUND_LOOKBACK))
        .drop("is_refund")
    )
    return refunds.join(matches, join_keys, "left").select(
        "contract_number",
        event_time.alias("refund_at"),
        "amount",
        "matched_at",
        (month_index("matched_at") < month_index(event_time)).alias("earlier_month"),
    )


def find_refunded_repayments(transactions: DataFrame) -> DataFrame:
    """Return the ledger rows reversed by refunds, at most one per refund even among duplicates.

    In time order, each refund reverses the latest unmatched repayment of the same contract and
    absolute amount within `REFUND_LOOKBACK`. This is LIFO matching: a refund is paired with the
    preceding repayment at the same stack depth.
    """
    event_time = F.col("payment_date")
    is_refund = F.col("is_refund")
    match_keys = ["contract_number", "size"]
    refunds = materialise(
        transactions.filter(F.col("payment_classification") == labels.REFUND)
        .withColumn("size", F.abs("amount"))
        .dropna(subset=[*match_keys, "payment_date"])
    )
    timeline = refunds.unionByName(
        _find_candidate_repayments(refunds, transactions)
    ).withColumn("is_refund", F.col("payment_classification") == labels.REFUND)
    row_struct = F.struct(event_time, *transactions.drop("payment_date").columns)
    events_with_depth = with_preceding_aggregates(
        materialise(timeline),
        per=match_keys,
        order=[event_time, is_refund, "report_date", row_struct],
        block=payment_day(),
        sums={"left_before": F.when(is_refund, -1).otherwise(1)},
    ).withColumn("depth", F.col("left_before") + (~is_refund).cast("int"))
    paired_events = with_preceding_aggregates(
        materialise(events_with_depth),
        per=[*match_keys, "depth"],
        order=[event_time, is_refund],
        block=payment_day(),
        maxima={"paid": F.when(~is_refund, row_struct)},
    )
    within_lookback = event_time <= F.col("paid.payment_date") + REFUND_LOOKBACK
    return (
        paired_events.filter(is_refund & within_lookback)
        .select("paid.*")
        .select(*transactions.columns)
    )


def _find_candidate_repayments(
    refunds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return repayments that match a refund on contract, absolute amount and lookback week."""

    def week_index(days_before: int) -> Column:
        return F.floor((F.unix_date(payment_day()) - days_before) / 7)

    lookback_weeks = F.explode(
        F.sequence(week_index(REFUND_LOOKBACK.days), week_index(0))
    )
    candidate_keys = refunds.select(
        "contract_number", "size", lookback_weeks.alias("week")
    ).distinct()
    return (
        payments.filter_receipts(transactions)
        .withColumns({"size": F.col("amount"), "week": week_index(0)})
        # Materialise so that Spark can split the skewed join when one account often pays one amount.
        .join(materialise(candidate_keys), candidate_keys.columns, "left_semi")
        .drop("week")
    )
