"""Train, save and apply regression models: logistic for probabilities, linear for amounts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.storage.scratch import materialise

_log = logging.getLogger(__name__)

EstimatorFactory = Callable[[], Estimator]

# Light L2 regularisation keeps the fit well defined under collinearity or perfect separation.
_ESTIMATOR_PARAMS = {"featuresCol": "vector", "labelCol": "actual", "regParam": 1e-3}
LOGISTIC_REGRESSION: EstimatorFactory = partial(
    LogisticRegression, **_ESTIMATOR_PARAMS, family="binomial", tol=1e-3
)
LINEAR_REGRESSION: EstimatorFactory = partial(
    LinearRegression, **_ESTIMATOR_PARAMS, solver="normal"
)

# Used when there is no training data: a 50% probability, or half an instalment.
FALLBACK_PREDICTION = 0.5

# Floating-point sums vary slightly with summation order; rounding makes reruns reproducible.
_DECIMALS = 6


def train(examples: DataFrame, estimator_factory: EstimatorFactory) -> PipelineModel:
    """Fit a pipeline that predicts `actual` from `features`, ignoring unlabelled examples."""
    feature_names = examples.schema["features"].dataType.names
    training_df = examples.dropna(subset=["actual"]).select(
        F.col("actual").cast("double"), "features.*"
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="vector")
    return Pipeline(stages=[assembler, estimator_factory()]).fit(training_df)


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `prediction`: the predicted value, or the positive-class probability for a classifier."""
    scored_df = model.transform(
        examples.select(F.struct("*").alias("case"), "features.*")
    )
    is_classifier = "probability" in scored_df.columns
    prediction = (
        vector_to_array("probability")[1] if is_classifier else F.col("prediction")
    )
    return scored_df.select(
        "case.*", F.round(prediction, _DECIMALS).alias("prediction")
    )


def train_and_score(
    examples: DataFrame,
    estimator_factory: EstimatorFactory,
    as_of: date,
    model_dir: str,
) -> DataFrame:
    """Train on labels known by `as_of`, save the model and score the examples for that date.

    If no labels are known yet, as in a new portfolio, no model is saved and every example gets
    `FALLBACK_PREDICTION`.
    """
    report_date = F.col("report_date")
    materialised_df = materialise(examples.filter(report_date <= as_of))
    training_df = materialised_df.filter(
        (F.col("decided_on") <= as_of) & F.col("actual").isNotNull()
    )
    scoring_df = materialised_df.filter(report_date == as_of)
    if training_df.isEmpty():
        _log.warning(
            "no outcome was known by %s, so no model is saved in %s", as_of, model_dir
        )
        return scoring_df.withColumn("prediction", F.lit(FALLBACK_PREDICTION))
    model = train(training_df, estimator_factory)
    model.write().overwrite().save(model_dir)
    return score(scoring_df, model)
