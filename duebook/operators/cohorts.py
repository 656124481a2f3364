"""Lease cohort analysis: cumulative default rates and time to ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_index, periods_elapsed
from duebook.functions.money import coalesce_zero, safe_divide
from duebook.functions.terms import is_lease, is_lost, is_paid_off
from duebook.operators import arrears
from duebook.period import ReportPeriod


def compute_default_curves(activity_log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the cumulative default rate of each monthly lease cohort by months on book."""
    in_default = F.col("bucket").isin(arrears.SERIOUSLY_LATE, arrears.LOST)
    default_age = month_index("defaulted_on") - month_index("cohort")
    cohort_age = month_index(F.lit(period.month_end)) - month_index("cohort")
    defaulted_count = F.when(
        F.col("default_age") <= F.col("months_on_book"), F.col("count")
    )
    return (
        arrears.build_account_months(activity_log)
        .groupBy("contract_number")
        .agg(
            F.trunc(F.min("lease_start"), "month").alias("cohort"),
            F.min(F.when(in_default, F.col("report_date"))).alias("defaulted_on"),
        )
        .filter(cohort_age >= 0)
        .groupBy("cohort", default_age.alias("default_age"))
        .count()
        .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), cohort_age)))
        .groupBy("cohort", "months_on_book")
        .agg(
            F.sum("count").alias("contracts"),
            coalesce_zero(F.sum(defaulted_count)).alias("defaulted"),
        )
        .withColumn("default_rate", safe_divide(F.col("defaulted"), F.col("contracts")))
    )


def compute_ownership_curves(activity_log: DataFrame) -> DataFrame:
    """Estimate survival and cumulative ownership probabilities by lease term and periods elapsed.

    Uses the Aalen-Johansen estimator: ownership and loss are competing risks, and open leases are
    right-censored when last observed. The windows process one row per period, not per contract.
    """
    owned = F.col("owned")
    lost = F.col("lost")
    at_risk = F.col("at_risk")
    age_window = Window.partitionBy("ltoperiod").orderBy("periods")
    reverse_age_window = Window.partitionBy("ltoperiod").orderBy(F.desc("periods"))
    previous_survival = F.lag("still_open", default=1.0).over(age_window)
    return (
        _get_lease_outcomes(activity_log)
        .groupBy("ltoperiod", "periods")
        .agg(
            *(
                F.count_if(F.col("end") == outcome).alias(outcome)
                for outcome in ("owned", "lost", "censored")
            )
        )
        .select(
            "ltoperiod",
            "periods",
            F.sum(owned + lost + F.col("censored"))
            .over(reverse_age_window)
            .alias("at_risk"),
            owned,
            lost,
            "censored",
        )
        .withColumn(
            "still_open",
            F.product(1 - safe_divide(owned + lost, at_risk)).over(age_window),
        )
        .withColumn("owning_now", previous_survival * safe_divide(owned, at_risk))
        .withColumn("owner_probability", F.sum("owning_now").over(age_window))
        .drop("owning_now")
    )


def _get_lease_outcomes(activity_log: DataFrame) -> DataFrame:
    """Return one row per lease with its term, duration and outcome (owned, lost or censored)."""
    report_date = F.col("report_date")
    ended_on = F.least("owned_on", "lost_on")
    duration = periods_elapsed("started_on", F.coalesce(ended_on, "last_seen"))
    outcome = (
        F.when(ended_on.isNull(), "censored")
        .when(ended_on == F.col("owned_on"), "owned")
        .otherwise("lost")
    )
    return (
        activity_log.groupBy("contract_number")
        .agg(
            F.min(F.when(is_lease(), F.col("created_date"))).alias("started_on"),
            F.max(F.when(is_lease(), F.col("ltoperiod"))).alias("ltoperiod"),
            F.min(F.when(is_paid_off(), report_date)).alias("owned_on"),
            F.min(F.when(is_lost(), report_date)).alias("lost_on"),
            F.max(report_date).alias("last_seen"),
        )
        .dropna(subset=["started_on", "ltoperiod"])
        .select(
            "ltoperiod",
            F.greatest(duration, F.lit(0)).alias("periods"),
            outcome.alias("end"),
        )
    )
