"""Segment contracts by repayment behaviour using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators import arrears
from duebook.period import MINOR_DELAY_DAYS
from duebook.storage.scratch import cached

SHARE_COLUMNS = ("late_share", "minor_share", "paying_share", "split_share")
NUM_SEGMENTS = 4
# Minimum number of open months needed to establish a repayment pattern.
MIN_MONTHS = 3
# Initial centroids are sampled by row position, so fixed partitioning keeps results reproducible.
_NUM_PARTITIONS = 8

Centroid = tuple[float, ...]


def build_payment_features(history: DataFrame) -> DataFrame:
    """Compute each contract's share of open months that were late, slightly late, paid and split."""
    days_overdue = F.col("days_overdue")
    payment_count = F.col("payments")
    conditions = (
        days_overdue > MINOR_DELAY_DAYS,
        days_overdue.between(1, MINOR_DELAY_DAYS),
        payment_count >= 1,
        payment_count >= 2,
    )
    month_count = F.count("*")
    return (
        history.filter(arrears.is_open())
        .groupBy("contract_number")
        .agg(
            month_count.alias("months"),
            *(
                (F.count_if(condition) / month_count).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions)
            ),
        )
        .filter(F.col("months") >= MIN_MONTHS)
        .drop("months")
    )


def fit_centroids(
    features: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> list[Centroid]:
    """Fit k-means on the share features and return the centroids by ascending `late_share`.

    Shares are ratios of small month counts, so the number of distinct feature vectors is bounded.
    Clustering those vectors, weighted by contract count, makes the cost independent of portfolio size.
    """
    distinct_features = features.groupBy(*SHARE_COLUMNS).agg(
        F.count("*").alias("contracts")
    )
    vectors = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(distinct_features)
    k_means = KMeans(
        k=num_segments, weightCol="contracts", seed=seed, maxIter=100, tol=1e-3
    )
    with cached(
        vectors.repartition(_NUM_PARTITIONS, *SHARE_COLUMNS).sortWithinPartitions(
            *SHARE_COLUMNS
        )
    ) as training_df:
        if training_df.isEmpty():
            return []
        model = k_means.fit(training_df)
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def with_segment(features: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add `segment`, the index of the centroid nearest to each contract's features."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            (F.col(name) - mean) ** 2 for name, mean in zip(SHARE_COLUMNS, centroid)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return features.withColumn("segment", nearest_index.cast("int"))


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return the contract count and mean feature values for each segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("contracts"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
