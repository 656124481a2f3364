"""Repayment behaviour models. Each is saved to `models/<name>` under `output_dir`."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import to_money
from duebook.models import cases, features, regression, segments
from duebook.operators.register import with_registered
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import ACTIVITY_LOG, CONTRACT_BASE, DAILY_TRANSACTIONS
from duebook.storage.scratch import (
    materialise,
    resolve_output_folder,
    create_scratch_folder,
)
from duebook.storage.tables import write_table

_EXAMPLE_COLUMNS = (
    "contract_number",
    "report_date",
    "features",
    "actual",
    "decided_on",
)


def delinquency_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Return predicted and actual delinquency for contracts in good standing a month ago."""
    scored_df = regression.train_and_score(
        cases.build_delinquency_examples(*_read_sources(spark, data_dir)).select(
            *_EXAMPLE_COLUMNS
        ),
        regression.LOGISTIC_REGRESSION,
        as_of=period.previous_month_end,
        model_dir=resolve_output_folder(
            spark, output_dir, "models", "delinquency_risk"
        ),
    )
    return scored_df.select(
        "contract_number", "actual", F.col("prediction").alias("probability")
    )


def delinquency_watchlist(
    spark: SparkSession,
    data_dir: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    model_dir: str | None = None,
) -> DataFrame:
    """Return contracts in good standing with their agent and next-month delinquency probability.

    Loads the model saved by `delinquency_risk_model` from `model_dir` if given, otherwise trains
    a new one.
    """
    examples_df = cases.build_delinquency_examples(
        *_read_sources(spark, data_dir)
    ).select(*_EXAMPLE_COLUMNS, "outstanding")
    if model_dir is None:
        scored_df = regression.train_and_score(
            examples_df,
            regression.LOGISTIC_REGRESSION,
            as_of=period.month_end,
            model_dir=create_scratch_folder(spark),
        )
    else:
        model = PipelineModel.load(model_dir)
        scored_df = regression.score(
            filter_by_report_dates(examples_df, period.month_end), model
        )
    return with_registered(
        scored_df, CONTRACT_BASE.read(spark, data_dir), "current_agent_id"
    ).select(
        "contract_number",
        "current_agent_id",
        F.col("prediction").alias("probability"),
        "outstanding",
        to_money(F.col("prediction") * F.col("outstanding")).alias("balance_at_risk"),
    )


def grace_payment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Predict the probability that an overdue contract pays within the grace window.

    Agents can then prioritise the contracts that are unlikely to pay.
    """
    scored_df = regression.train_and_score(
        cases.build_grace_payment_examples(
            *_read_sources(spark, data_dir), period.grace_days
        ).select(*_EXAMPLE_COLUMNS),
        regression.LOGISTIC_REGRESSION,
        as_of=period.month_end,
        model_dir=resolve_output_folder(spark, output_dir, "models", "grace_payment"),
    )
    return scored_df.select(
        "contract_number", "actual", F.col("prediction").alias("probability")
    )


def collection_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Return each open contract's predicted and actual payments for the month, in instalments."""
    scored_df = regression.train_and_score(
        cases.build_next_month_payment_examples(*_read_sources(spark, data_dir)).select(
            *_EXAMPLE_COLUMNS, "monthly_payment"
        ),
        regression.LINEAR_REGRESSION,
        as_of=period.previous_month_end,
        model_dir=resolve_output_folder(
            spark, output_dir, "models", "collection_forecast"
        ),
    )
    return scored_df.select(
        "contract_number",
        "monthly_payment",
        F.col("actual").alias("actual_periods"),
        features.clip(F.col("prediction"), 0.0, features.MAX_PERIODS).alias(
            "predicted_periods"
        ),
    )


def payer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster contracts into four segments by repayment behaviour; segment 0 is late least often."""
    features_df = materialise(
        segments.build_payment_features(
            features.build_account_history(*_read_sources(spark, data_dir))
        )
    )
    segmented_df = segments.with_segment(
        features_df, segments.fit_centroids(features_df)
    )
    path = resolve_output_folder(spark, output_dir, "models", "payer_segments")
    write_table(segments.summarise_segments(segmented_df), path)
    return segmented_df


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ACTIVITY_LOG.read(spark, data_dir), DAILY_TRANSACTIONS.read(spark, data_dir)
