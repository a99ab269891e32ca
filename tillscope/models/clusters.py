"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from tillscope.functions.money import to_cents
from tillscope.models.examples import SEED, UntrainableError, fixed_layout
from tillscope.storage.scratch import materialize

# Maximum number of k-means initialisations, since a run can end with an empty cluster.
MAX_STARTS = 10


def rfm_clusters(customers: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Add ``cluster``, numbered from 1 by descending mean spend, to scored buyers.

    Clustering uses standardised recency, log frequency and log spend. Buyers with null recency or
    with null or non-finite spend are excluded.
    """
    has_valid_rfm = isnotnull("recency") & (F.abs("monetary") < float("inf"))
    buyers = materialize(customers.where(has_valid_rfm))
    feature_cols = [
        col("recency"),
        ln("frequency"),
        log1p(greatest("monetary", lit(0.0))),
    ]
    buyer_points = buyers.withColumn("place", array(*feature_cols))
    # Deduplicate identical points and use their buyer count as the sample weight.
    weighted_points = materialize(buyer_points.groupBy("place").count())
    point_count = weighted_points.count()
    if point_count < 2:
        return buyers.withColumn("cluster", lit(1))

    scaled_vector = _standardised_vector(buyer_points, len(feature_cols))
    with fixed_layout(
        weighted_points.withColumn("features", scaled_vector), "place", point_count
    ) as points:
        model = _fit(points, min(k, point_count), seed)
    predictions = model.transform(buyer_points.withColumn("features", scaled_vector))
    mean_spend = dict(
        predictions.groupBy("prediction")
        .agg(F.mean(to_cents(col("monetary"))))
        .collect()
    )
    ranked_clusters = sorted(
        mean_spend, key=lambda cluster_id: (-mean_spend[cluster_id], cluster_id)
    )
    cluster = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return predictions.select(*buyers.columns, cluster.alias("cluster"))


def _standardised_vector(points: DataFrame, num_features: int) -> Column:
    """Return ``place`` as a vector of z-scores, with constant features set to 0."""
    feature_cols = [col("place")[i] for i in range(num_features)]
    stats = points.agg(
        *(struct(F.mean(x), stddev_pop(x), F.min(x) < F.max(x)) for x in feature_cols)
    ).first()
    scaled_cols = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(feature_cols, stats)
    )
    return array_to_vector(array(*scaled_cols))


def _fit(points: DataFrame, k: int, seed: int) -> KMeansModel:
    for attempt in range(MAX_STARTS):
        # Prefer the default k-means||, but it may find fewer than k centroids on very few points.
        init_mode = "random" if attempt else "k-means||"
        estimator = KMeans(
            k=k, seed=seed + attempt, initMode=init_mode, weightCol="count", maxIter=500
        )
        model = estimator.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise UntrainableError(
        f"k-means left one of {k} clusters empty in {MAX_STARTS} starts"
    )
