"""Collection reports by agent and territory: statements, rankings and follow-up worklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import at_month_end
from duebook.functions.money import to_money, coalesce_zero, safe_divide, total
from duebook.operators.running import with_preceding_aggregates
from duebook.storage.scratch import materialise

WORKLIST_LENGTH = 20

# Sales hierarchy columns from the top down, and the grain label for each rollup depth.
_HIERARCHY = ("tm_name", "agent_district", "current_agent_id")
_GRAINS = ("total", "manager", "district", "agent")
# Number of buckets used to rank rates in parallel, avoiding a single-partition sort.
_RATE_BUCKETS = 100


def build_incentive_statement(base: DataFrame) -> DataFrame:
    """Aggregate collections and incentive-eligible amounts per agent, with no commission rate applied.

    A contract listed under two agents counts for both. `unvalued_rows` counts null incentives.
    """
    return base.groupBy("current_agent_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("contract_number").alias("contracts"),
        total("total_charged_amount").alias("collected"),
        total("curr_month_collection").alias("current_amount"),
        total("prev_collection_curr_month").alias("prepaid_amount"),
        total("overdue_payment").alias("overdue_amount"),
        total("current_for_advance").alias("advance_amount"),
        total("total_incentive_collection").alias("incentive"),
        F.count_if(F.col("total_incentive_collection").isNull()).alias("unvalued_rows"),
    )


def compute_payouts(base: DataFrame) -> DataFrame:
    """Compute each agent's payable incentive and the maximum amount on hold.

    A contract is payable, once, if all its rows agree on the agent and the amount. Otherwise it is
    held for every agent it is listed under, at the highest amount listed for that agent.
    """
    incentive = coalesce_zero("total_incentive_collection")
    is_consistent = F.col("agreed")
    has_single_agent = F.count("*").over(Window.partitionBy("contract_number")) == 1
    return (
        base.groupBy("contract_number", "current_agent_id")
        .agg(F.min(incentive).alias("lowest"), F.max(incentive).alias("highest"))
        .withColumn("agreed", has_single_agent & (F.col("lowest") == F.col("highest")))
        .groupBy("current_agent_id")
        .agg(
            F.count_if(is_consistent).alias("payable_contracts"),
            total(F.when(is_consistent, F.col("highest"))).alias("payable"),
            F.count_if(~is_consistent).alias("held_contracts"),
            total(F.when(~is_consistent, F.col("highest"))).alias("held"),
        )
    )


def build_territory_rollup(ageing: DataFrame) -> DataFrame:
    """Roll up collections and unpaid contracts by agent, district and manager, with a grand total.

    `grain` distinguishes a subtotal row from a group whose manager, district or agent is null.
    """
    grouping_sets = [
        [*_HIERARCHY[:depth], "contract_number"] for depth in range(len(_GRAINS))
    ]
    depth = len(_HIERARCHY) - sum(F.grouping(level) for level in _HIERARCHY)
    contract_totals = ageing.groupingSets(
        grouping_sets, *_HIERARCHY, "contract_number"
    ).agg(
        F.lit(list(_GRAINS))[depth].alias("grain"),
        F.count("*").alias("row_count"),
        F.bool_or(F.col("final_collection_status") == labels.LATE_UNPAID).alias(
            "unpaid"
        ),
        total("total_charged_amount").alias("collected"),
        total("total_incentive_collection").alias("incentive"),
    )
    return contract_totals.groupBy("grain", *_HIERARCHY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("contracts"),
        F.count_if("unpaid").alias("unpaid_contracts"),
        total("collected").alias("collected"),
        total("incentive").alias("incentive"),
    )


def build_leaderboard(ageing: DataFrame) -> DataFrame:
    """Rank agents by their share of contracts paid on time, within their territory and overall."""
    scores = materialise(
        ageing.filter(F.col("current_agent_id").isNotNull())
        .groupBy("tm_name", "current_agent_id", "contract_number")
        .agg(
            F.bool_and(F.col("final_collection_status") == labels.ONTIME).alias(
                "ontime"
            )
        )
        .groupBy("tm_name", "current_agent_id")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if("ontime").alias("ontime_contracts"),
        )
        .withColumn(
            "ontime_rate", safe_divide(F.col("ontime_contracts"), F.col("contracts"))
        )
    )
    territory_scope = F.struct(F.lit("territory").alias("scope"), "tm_name")
    overall_scope = F.struct(
        F.lit("overall").alias("scope"), F.lit("").alias("tm_name")
    )
    ranks = _rank_rates(scores, F.array(territory_scope, overall_scope))
    return (
        scores.withColumn("league", territory_scope)
        .join(
            ranks.withColumnRenamed("rank", "territory_rank"), ["league", "ontime_rate"]
        )
        .withColumn("league", overall_scope)
        .join(
            ranks.withColumnRenamed("rank", "overall_rank"), ["league", "ontime_rate"]
        )
        .select(*scores.columns, "territory_rank", "overall_rank")
    )


def _rank_rates(scores: DataFrame, scopes: Column) -> DataFrame:
    """Rank each distinct rate within each scope as one plus the number of agents with a higher rate."""
    rate = F.col("ontime_rate")
    rate_counts = (
        scores.select(F.explode(scopes).alias("league"), rate)
        .groupBy("league", rate)
        .count()
    )
    return with_preceding_aggregates(
        rate_counts,
        per=["league"],
        order=[rate.desc()],
        block=F.floor(-rate * _RATE_BUCKETS),
        sums={"better": F.col("count")},
    ).select("league", rate, (F.col("better") + 1).cast("int").alias("rank"))


def compute_incentive_trend(history: DataFrame) -> DataFrame:
    """Compute each agent's monthly incentive, month-over-month change and year-to-date total."""
    ytd_window = Window.partitionBy("current_agent_id", F.year("report_date")).orderBy(
        "report_date"
    )
    return (
        history.filter(F.col("current_agent_id").isNotNull())
        .groupBy("current_agent_id", "report_date")
        .agg(
            F.count_distinct("contract_number").alias("contracts"),
            total("total_incentive_collection").alias("incentive"),
        )
        .withColumn(
            "previous_incentive", at_month_end("incentive", -1, per="current_agent_id")
        )
        .withColumn(
            "incentive_change",
            to_money(F.col("incentive") - F.col("previous_incentive")),
        )
        .withColumn("year_to_date", to_money(F.sum("incentive").over(ytd_window)))
    )


def build_worklist(ageing: DataFrame, top_n: int = WORKLIST_LENGTH) -> DataFrame:
    """Return each agent's `top_n` unpaid leases by amount owed.

    Spark applies the rank filter before the shuffle, so a skewed key such as a house agent stays small.
    """
    owed_amount = to_money(F.col("owed_period") * F.col("monthly_payment"))
    is_unpaid = F.col("final_collection_status") == labels.LATE_UNPAID
    priority_window = Window.partitionBy("current_agent_id").orderBy(
        F.desc("owed_amount"), "contract_number"
    )
    return (
        ageing.filter(
            is_unpaid & (F.col("own_status") == labels.LEASING) & (owed_amount > 0)
        )
        .groupBy("current_agent_id", "contract_number")
        .agg(
            F.max(owed_amount).alias("owed_amount"),
            F.max("final_collection_interval").alias("days_late"),
        )
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= top_n)
        .select(
            "current_agent_id",
            "contract_number",
            "priority",
            "owed_amount",
            "days_late",
        )
    )
