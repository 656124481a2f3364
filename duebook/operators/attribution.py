"""Attribute unmatched repayments to their intended contracts.

A repayment is unmatched if its contract number is null, missing from the register, or belongs to a
pooled account. The evidence types, from strongest to weakest, are:

- `logged_contract`: the number has snapshots, so it is valid and the register is incomplete.
- `mistyped_number`: the number is one typo away from a contract with the same start date.
- `credited_that_moment`: a contract was credited with more than it paid (a shortfall), and its
  status changed at the exact timestamp of this payment.
- `credited_that_day`: the shortfall equals this payment, and the status changed on the same day.
- `missing_cash`: the shortfall equals this payment, and arose at the next credit after it.

Candidates are aggregated per join key before joining to payments, avoiding a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.money import to_money, coalesce_zero, total
from duebook.functions.terms import is_repayment, payment_day
from duebook.storage.scratch import materialise

# Reason codes for unmatched payments.
NO_CONTRACT = "no_contract"
UNKNOWN_CONTRACT = "unknown_contract"
POOLED = "pooled_account"

# A month is flagged as `flooded` if receipts exceed credits by at least this many instalments.
POOLED_PERIODS = 5
# An account is pooled if most of its months are flagged, and at least this many.
POOLED_MONTHS = 3

# Approximate precision of each evidence type when it identifies a single contract.
EVIDENCE_CONFIDENCE = {
    "logged_contract": 0.99,
    "mistyped_number": 0.95,
    "credited_that_moment": 0.95,
    "credited_that_day": 0.9,
    "missing_cash": 0.7,
}
# Join keys used to match a payment to a contract's shortfall, per evidence type.
_EVIDENCE_JOIN_KEYS = {
    "credited_that_moment": ["payment_date"],
    "credited_that_day": ["day", "amount"],
    "missing_cash": ["day_paid", "amount"],
}
# An instalment is assumed to be paid within this many days before it is credited.
_PAYMENT_WINDOW_DAYS = 60
_PAYMENT_COLUMNS = (
    "contract_number",
    "created_date",
    "payment_date",
    "amount",
    "report_date",
)


def attribute_unmatched_payments(
    transactions: DataFrame, activity_log: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Return each unmatched repayment with its `reason`, best `evidence` and `candidates` count.

    `suggested_contract` is set only if the evidence identifies a single contract and there are no
    `rivals` (other unmatched payments that match the same shortfall). `confidence` is the
    `EVIDENCE_CONFIDENCE` of the evidence type divided by the number of equally plausible matches.
    """
    contract = F.col("contract_number")
    reason = F.col("reason")
    repayments = transactions.filter(is_repayment()).select(*_PAYMENT_COLUMNS)
    # Materialise the lookups so Spark knows their size and can split skewed pooled accounts.
    credit_gaps = materialise(_find_credit_gaps(activity_log, transactions))
    unmatched_numbers = materialise(
        _find_unmatched_numbers(repayments, credit_gaps, activity_log, contract_base)
    )
    unmatched = materialise(
        repayments.withColumn("start", F.struct("created_date"))
        .join(unmatched_numbers, ["contract_number", "start"], "left")
        .withColumn("reason", F.when(contract.isNull(), NO_CONTRACT).otherwise(reason))
        .filter(reason.isNotNull())
        .withColumns(
            {
                "day": payment_day(),
                "day_paid": _effective_payment_day(),
                "rivals": F.lit(0),
            }
        )
        .withColumnRenamed("by_number", "clue")
    )
    shortfalls = _explode_shortfalls_by_day(credit_gaps)
    # Pooled-account payments may be correctly booked, so they do not compete with non-pooled ones.
    claim_count = F.when(reason == POOLED, F.col("all_claims")).otherwise(
        F.col("unpooled_claims")
    )
    best_match = F.col("clue")
    rival_count = F.col("rivals")
    for evidence, join_keys in _EVIDENCE_JOIN_KEYS.items():
        matches = materialise(
            _match_shortfalls(
                unmatched.filter(best_match.isNull()), shortfalls, evidence, join_keys
            )
        )
        shortfalls = shortfalls.join(matches, join_keys, "left_anti")
        updates = {
            "clue": F.coalesce(best_match, "match"),
            "rivals": F.when(
                best_match.isNull(), coalesce_zero(claim_count - 1)
            ).otherwise(rival_count),
        }
        unmatched = (
            unmatched.join(matches, join_keys, "left")
            .withColumns(updates)
            .select(*unmatched.columns)
        )

    match_count = F.greatest(best_match["candidates"], rival_count + 1)
    confidence_map = F.map_from_arrays(
        F.lit(list(EVIDENCE_CONFIDENCE)), F.lit(list(EVIDENCE_CONFIDENCE.values()))
    )
    return unmatched.select(
        *_PAYMENT_COLUMNS,
        reason,
        F.when(match_count == 1, best_match["contract"]).alias("suggested_contract"),
        best_match["evidence"].alias("evidence"),
        coalesce_zero(best_match["candidates"]).alias("candidates"),
        rival_count,
        coalesce_zero(confidence_map[best_match["evidence"]] / match_count).alias(
            "confidence"
        ),
    )


def _explode_shortfalls_by_day(credit_gaps: DataFrame) -> DataFrame:
    """Explode each contract's shortfalls into one row per possible payment day."""
    credit_day = F.col("credited_at").cast("date")
    report_date = F.col("report_date")
    earliest_day = F.greatest(
        F.col("credited_before").cast("date"),
        F.date_sub(credit_day, _PAYMENT_WINDOW_DAYS),
    )
    candidate_days = F.coalesce(
        F.sequence(F.least(earliest_day, credit_day), credit_day),
        F.sequence(F.trunc(report_date, "month"), report_date),
    )
    return credit_gaps.filter(F.col("missing") > 0).select(
        F.struct("contract_number", report_date).alias("shortfall"),
        F.col("credited_at").alias("payment_date"),
        credit_day.alias("day"),
        F.explode(candidate_days).alias("day_paid"),
        F.col("missing").alias("amount"),
    )


def _match_shortfalls(
    unmatched: DataFrame, shortfalls: DataFrame, evidence: str, join_keys: list[str]
) -> DataFrame:
    """Match payments to shortfalls on `join_keys`, counting candidates and competing payments."""
    candidates = shortfalls.groupBy(*join_keys).agg(
        F.min("shortfall").alias("shortfall"),
        F.count_distinct("shortfall").alias("candidates"),
    )
    claim_counts = {
        "all_claims": F.count("*"),
        "unpooled_claims": F.count_if(F.col("reason") != POOLED),
    }
    return (
        unmatched.groupBy(*join_keys)
        .agg(*(count.alias(name) for name, count in claim_counts.items()))
        .join(candidates, join_keys)
        .select(
            *join_keys,
            *(
                F.sum(name).over(Window.partitionBy("shortfall")).alias(name)
                for name in claim_counts
            ),
            _evidence_struct(
                evidence, F.col("shortfall.contract_number"), F.col("candidates")
            ).alias("match"),
        )
    )


def _evidence_struct(
    evidence: str, contract: Column, candidate_count: Column
) -> Column:
    return F.struct(
        F.lit(evidence).alias("evidence"),
        contract.alias("contract"),
        candidate_count.cast("long").alias("candidates"),
    )


def _effective_payment_day() -> Column:
    return F.coalesce(payment_day(), "report_date")


def _find_credit_gaps(activity_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return account months with a new shortfall (`missing`), plus all months of `pooled` accounts.

    Cash is counted up to `credited_at`, the time of the last status change. Later payments go
    towards the next instalment, and including them would understate the current shortfall.
    """
    month_keys = ["contract_number", "report_date"]
    price = F.max("monthly_payment")
    monthly_credits = materialise(
        activity_log.groupBy(*month_keys)
        .agg(
            price.alias("price"),
            # The down payment covers the first period.
            to_money((F.max("paidperiod") - 1) * price).alias("credited"),
            F.max("last_status_update").alias("credited_at"),
        )
        .filter((F.col("price") > 0) & F.col("credited").isNotNull())
    )
    is_repayment_or_voucher = is_repayment() | (
        F.col("payment_classification") == labels.VOUCHER
    )
    amount_after_credit = F.when(
        F.col("payment_date") > F.col("credited_at"), F.col("amount")
    )
    monthly_cash = (
        transactions.filter(is_repayment_or_voucher)
        .withColumn("report_date", F.last_day(_effective_payment_day()))
        .join(monthly_credits, month_keys, "left")
        .groupBy(*month_keys)
        .agg(
            total("amount").alias("cash"),
            total(amount_after_credit).alias("cash_after"),
        )
    )
    account_window = Window.partitionBy("contract_number")
    month_window = account_window.orderBy("report_date")
    cumulative_shortfall = F.col("short")
    credited = F.col("credited")
    has_new_credit = credited > F.lag(credited, default=0).over(month_window)
    credit = F.struct(
        "credited_at",
        (cumulative_shortfall + coalesce_zero("cash_after")).alias("short"),
    )
    previous_credit = F.last("credit", True).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    surplus = (
        F.lag(cumulative_shortfall, default=0).over(month_window) - cumulative_shortfall
    )
    overpaid_months = F.count_if("flooded").over(account_window)
    return (
        monthly_credits.join(monthly_cash.dropna(), month_keys, "full")
        .withColumn("short", credited - coalesce_zero(F.sum("cash").over(month_window)))
        .filter(cumulative_shortfall.isNotNull())
        .withColumn("credit", F.when(has_new_credit, credit))
        .withColumn("before", previous_credit)
        .withColumn(
            "missing", to_money(F.col("credit.short") - coalesce_zero("before.short"))
        )
        .withColumn("credited_before", F.col("before.credited_at"))
        .withColumn("flooded", surplus >= POOLED_PERIODS * F.col("price"))
        .withColumn(
            "pooled",
            (overpaid_months >= POOLED_MONTHS)
            & (overpaid_months * 2 > F.count("*").over(account_window)),
        )
        .filter(F.col("pooled") | (F.col("missing") > 0))
        .select(*month_keys, "credited_at", "credited_before", "missing", "pooled")
    )


def _find_unmatched_numbers(
    repayments: DataFrame,
    credit_gaps: DataFrame,
    activity_log: DataFrame,
    contract_base: DataFrame,
) -> DataFrame:
    """Return unknown and pooled contract numbers per `start` date, with any number-based evidence."""
    contract = F.col("contract_number")

    def flag_contracts(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(contract, F.lit(True).alias(flag_col)).distinct()

    unmatched_numbers = materialise(
        repayments.select(contract, "created_date")
        .filter(contract.isNotNull())
        .distinct()
        .join(
            flag_contracts(credit_gaps.filter("pooled"), "pooled"),
            "contract_number",
            "left",
        )
        .join(flag_contracts(contract_base, "registered"), "contract_number", "left")
        .filter(F.col("pooled") | F.col("registered").isNull())
        .join(flag_contracts(activity_log, "logged"), "contract_number", "left")
    )
    typo_matches = _find_closest_typo_matches(
        unmatched_numbers.filter(F.col("logged").isNull()), contract_base
    )
    is_pooled = F.col("pooled").isNotNull()
    logged_match = F.when(
        F.col("logged") & ~is_pooled,
        _evidence_struct("logged_contract", contract, F.lit(1)),
    )
    return unmatched_numbers.join(
        typo_matches, ["contract_number", "created_date"], "left"
    ).select(
        contract,
        # Wrap the start date in a struct to make the join null-safe.
        F.struct("created_date").alias("start"),
        F.when(is_pooled, POOLED).otherwise(UNKNOWN_CONTRACT).alias("reason"),
        F.coalesce(logged_match, "mistyped").alias("by_number"),
    )


def _find_closest_typo_matches(
    unknown_numbers: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Match unknown numbers to the numerically closest typo variants with the same start date."""
    keys = ["contract_number", "created_date"]
    candidate = F.col("meant")
    registered = contract_base.select(
        F.col("contract_number").alias("meant"), "created_date"
    )
    distance_window = Window.partitionBy(*keys).orderBy(
        F.abs(candidate - F.col("contract_number"))
    )
    return (
        unknown_numbers.select(
            *keys, F.explode(typo_variants(F.col("contract_number"))).alias("meant")
        )
        .join(registered.distinct(), registered.columns)
        .withColumn("nearness", F.rank().over(distance_window))
        .filter(F.col("nearness") == 1)
        .groupBy(*keys)
        .agg(
            _evidence_struct("mistyped_number", F.min(candidate), F.count("*")).alias(
                "mistyped"
            )
        )
    )


def typo_variants(number: Column) -> Column:
    """Return the off-by-one, single-digit substitution and adjacent transposition variants."""
    digits = number.cast("string")

    def variants_at(position: Column) -> Column:
        transposed = F.overlay(
            digits, F.reverse(F.substring(digits, position, 2)), position
        )
        return F.array(
            transposed,
            *(F.overlay(digits, F.lit(str(digit)), position) for digit in range(10)),
        )

    digit_variants = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(digits)), variants_at)
    )
    off_by_one = F.array(F.try_subtract(number, F.lit(1)), F.try_add(number, F.lit(1)))
    return F.array_remove(
        F.array_union(digit_variants.try_cast("array<long>"), off_by_one), number
    )
