"""Detect agents who may be gaming the incentive rules.

Three patterns earn incentives that the customer's payments do not justify:

- `token`: the month's only payment is a small part of an instalment, yet counts as a whole one.
- `month_end`: the month's first payment arrives in its last days, well after the due date.
- `refunded`: a repayment is refunded in a later month, after its incentive has been paid.

All of these also occur legitimately, so each agent is compared with all other agents. A flag is a
reason to review an agent's contracts, not proof of misconduct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide, total
from duebook.period import MINOR_DELAY_DAYS
from duebook.storage.scratch import materialise

PATTERNS = ("token", "month_end", "refunded")
_MONTH_COUNT_COLUMNS = ("paying_months", *(f"{pattern}_months" for pattern in PATTERNS))
_SCORE_COLUMNS = {pattern: f"{pattern}_score" for pattern in PATTERNS}

# A month's only payment is a token payment if it is below this percentage of an instalment.
TOKEN_PAYMENT_PERCENT = 50
# Number of days at the end of the month in which a first payment can match `month_end`.
MONTH_END_DAYS = 3
# Minimum score and number of affected contracts required to flag an agent for a pattern.
FLAG_THRESHOLD = 3.0
MIN_CONTRACTS = 3
# Median absolute deviation (MAD) of the standard normal distribution.
_MAD_SCALE = 0.6745


def count_pattern_months(history: DataFrame, refunds: DataFrame) -> DataFrame:
    """Count each agent's contract-months with payments, and how many match each pattern.

    Args:
        history: The base tables of all months.
        refunds: The refunds, each with its `matched_at` timestamp.
    """
    amount_paid = F.col("total_charged_amount")
    instalment_amount = F.col("monthly_payment")
    is_token = (F.col("payment_count") == 1) & (
        amount_paid * 100 < instalment_amount * TOKEN_PAYMENT_PERCENT
    )
    is_late_at_month_end = (
        F.datediff("report_date", "payment_date") < MONTH_END_DAYS
    ) & (F.datediff("payment_date", "exp_payment_date") > MINOR_DELAY_DAYS)
    reversals = (
        refunds.filter("earlier_month")
        .groupBy("contract_number", F.last_day("matched_at").alias("report_date"))
        .agg(total(F.abs("amount")).alias("refunded"))
    )
    return (
        history.filter(
            (F.col("payment_count") > 0) & F.col("current_agent_id").isNotNull()
        )
        .groupBy("contract_number", "report_date", "current_agent_id")
        .agg(
            F.max(F.when(is_token, instalment_amount - amount_paid)).alias("token"),
            F.max(F.when(is_late_at_month_end, True)).alias("month_end"),
        )
        .join(reversals, ["contract_number", "report_date"], "left")
        .groupBy("current_agent_id", "contract_number")
        .agg(
            F.count("*").alias("paying_months"),
            *(F.count(pattern).alias(f"{pattern}_months") for pattern in PATTERNS),
            total("token").alias("token_overcredit"),
            total("refunded").alias("refunded_amount"),
        )
        .groupBy("current_agent_id")
        .agg(
            F.count("*").alias("contracts"),
            *(
                F.count_if(F.col(f"{pattern}_months") > 0).alias(f"{pattern}_contracts")
                for pattern in PATTERNS
            ),
            *(F.sum(column).alias(column) for column in _MONTH_COUNT_COLUMNS),
            *(
                total(column).alias(column)
                for column in ("token_overcredit", "refunded_amount")
            ),
        )
    )


def with_anomaly_scores(agents: DataFrame) -> DataFrame:
    """Add a score for each pattern, a `flagged` indicator and the `reasons` for the flag.

    A customer's payments are correlated across months, so even honest agents vary by more than
    sampling error. Scores are therefore scaled down by a MAD-based overdispersion factor.
    """
    agents = materialise(agents)
    totals = {column: F.sum(column) for column in _MONTH_COUNT_COLUMNS}
    z_scores = {
        score_col: _excess_z_score(f"{pattern}_months")
        for pattern, score_col in _SCORE_COLUMNS.items()
    }
    dispersion_factors = {
        score_col: _overdispersion(score_col) for score_col in z_scores
    }
    scaled_scores = {
        score_col: F.round(F.col(score_col) / F.col("overall")[score_col], 2)
        for score_col in z_scores
    }
    reasons = F.concat_ws(
        ", ", *(F.when(_is_outlier(pattern), pattern) for pattern in PATTERNS)
    )
    return (
        _with_global_aggregates(agents, totals)
        .withColumns(z_scores)
        .transform(_with_global_aggregates, dispersion_factors)
        .withColumns(scaled_scores)
        .withColumns(
            {"flagged": reasons != "", "reasons": F.nullif(reasons, F.lit(""))}
        )
        .drop("overall")
    )


def _overdispersion(score_col: str) -> Column:
    """Return an aggregate for the ratio of observed to expected score dispersion, floored at 1."""
    return F.greatest(
        F.percentile_approx(F.abs(score_col), 0.5) / _MAD_SCALE, F.lit(1.0)
    )


def _is_outlier(pattern: str) -> Column:
    has_min_contracts = F.col(f"{pattern}_contracts") >= MIN_CONTRACTS
    return has_min_contracts & (F.col(_SCORE_COLUMNS[pattern]) >= FLAG_THRESHOLD)


def _with_global_aggregates(
    agents: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Set `overall` to a struct of the given aggregates, computed over all agents."""
    aggregates_struct = F.struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return agents.withColumn("overall", agents.select(aggregates_struct).scalar())


def _excess_z_score(count_col: str) -> Column:
    """Return the z-score of the agent's `count_col` share of paying months against all others.

    Shares are arcsine-transformed so the standard error does not depend on how rare a pattern is.
    """
    agent_months = F.col("paying_months")
    overall = F.col("overall")
    peer_months = overall["paying_months"] - agent_months
    agent_arcsine = F.asin(F.sqrt(safe_divide(F.col(count_col), agent_months)))
    peer_arcsine = F.asin(
        F.sqrt(safe_divide(overall[count_col] - F.col(count_col), peer_months))
    )
    return F.zeroifnull(
        2
        * (agent_arcsine - peer_arcsine)
        * F.sqrt(safe_divide(agent_months, agent_months + peer_months) * peer_months)
    )
