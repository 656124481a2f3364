"""Forecasts from a Markov chain over the arrears buckets, estimated from historical transitions.

Spark aggregates the snapshots into transition counts per pair of buckets. The chain is solved on
those counts, which form at most a 9x9 matrix regardless of portfolio size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import coalesce_zero, safe_divide
from duebook.operators import arrears
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod

PROJECTED_MONTHS = 12


def project_buckets(
    activity_log: DataFrame, period: ReportPeriod, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project the expected number of contracts per bucket and lease term for the coming months."""
    bucket = F.col("bucket")
    report_date = F.col("report_date")
    transition_count = F.col("moved")
    is_past_transition = (
        arrears.is_open()
        & F.col("next_bucket").isNotNull()
        & (report_date <= period.previous_month_end)
    )
    probability = safe_divide(
        transition_count,
        F.sum(transition_count).over(Window.partitionBy("ltoperiod", bucket)),
    )
    current_counts = (
        coalesce_zero(F.sum(F.when(bucket == name, F.col("held")))).cast("double")
        for name in arrears.BUCKETS
    )
    chains = (
        arrears.with_next_bucket(arrears.build_account_months(activity_log))
        .withColumn(
            "ltoperiod", F.max("ltoperiod").over(Window.partitionBy("contract_number"))
        )
        .groupBy("ltoperiod", bucket, "next_bucket")
        .agg(
            F.count_if(is_past_transition).alias("moved"),
            F.count_if(report_date == period.month_end).alias("held"),
        )
        .withColumn(
            "move",
            F.when(
                transition_count > 0,
                F.struct(bucket, "next_bucket", probability.alias("p")),
            ),
        )
        .groupBy("ltoperiod")
        .agg(
            F.sum("held").alias("contracts"),
            F.map_from_arrays(
                F.lit(list(arrears.BUCKETS)), F.array(*current_counts)
            ).alias("mix"),
            F.sort_array(F.collect_list("move")).alias("moves"),
        )
        .filter(F.col("contracts") > 0)
    )
    projected_mix = F.aggregate(
        F.array_repeat("moves", F.col("months_ahead")), "mix", _apply_transitions
    )
    return chains.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    ).select(
        "ltoperiod",
        "months_ahead",
        F.explode(projected_mix).alias("bucket", "expected_contracts"),
    )


def _apply_transitions(mix: Column, moves: Column) -> Column:
    """Apply the transitions in `moves` once to `mix`, a map from bucket to contract count.

    A bucket with no outgoing transitions retains its contracts.
    """

    def compute_next_count(bucket: Column, current_count: Column) -> Column:
        inflow = F.aggregate(
            F.filter(moves, lambda transition: transition["next_bucket"] == bucket),
            F.lit(0.0),
            lambda acc, transition: acc + mix[transition["bucket"]] * transition["p"],
        )
        has_outgoing = F.exists(
            moves, lambda transition: transition["bucket"] == bucket
        )
        return inflow + F.when(has_outgoing, 0.0).otherwise(current_count)

    return F.transform_values(mix, compute_next_count)


def compute_loss_provision(activity_log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute each open contract's lifetime loss probability and probability-weighted balance."""
    transition_counts = (
        arrears.get_bucket_transitions(arrears.build_account_months(activity_log))
        .filter(
            arrears.is_open("from_bucket") & (F.col("report_date") < period.month_end)
        )
        .groupBy("from_bucket", "to_bucket")
        .count()
    )
    bucket_index = arrears.BUCKETS.index
    count_matrix = np.zeros((len(arrears.BUCKETS), len(arrears.BUCKETS)))
    for from_bucket, to_bucket, count in transition_counts.collect():
        count_matrix[bucket_index(from_bucket), bucket_index(to_bucket)] = count
    probabilities = compute_absorption_probabilities(
        count_matrix, bucket_index(arrears.LOST)
    )
    loss_probability = F.map_from_arrays(
        F.lit(list(arrears.BUCKETS)), F.lit(probabilities)
    )[F.col("bucket")]
    return (
        arrears.build_account_months(
            filter_by_report_dates(activity_log, period.month_end)
        )
        .filter(arrears.is_open())
        .select(
            "contract_number",
            "bucket",
            "outstanding",
            loss_probability.alias("loss_probability"),
            (F.col("outstanding").cast("double") * loss_probability).alias("provision"),
        )
    )


def compute_absorption_probabilities(counts: np.ndarray, target: int) -> list[float]:
    """Return the probability of eventually reaching `target` from each state.

    `counts` is the transition count matrix, in which `target` must be an absorbing state.
    """
    num_states = len(counts)
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Exclude states with no path to the target, which would make the linear system singular.
    reaches_target = (
        np.linalg.matrix_power(np.eye(num_states) + (counts > 0), num_states)[:, target]
        > 0
    )
    reaches_target[target] = False
    transient_matrix = transition_matrix[np.ix_(reaches_target, reaches_target)]
    probabilities = np.eye(num_states)[target]
    probabilities[reaches_target] = np.linalg.solve(
        np.eye(len(transient_matrix)) - transient_matrix,
        transition_matrix[reaches_target, target],
    )
    return probabilities.clip(0, 1).tolist()
