"""Confidence intervals for conversion rates."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillscope.operators.tallies import sum_columns, aggregate_measures


def conversion_confidence(
    features: DataFrame, by: str, confidence_level: float = 0.95
) -> DataFrame:
    """Compute purchases per 100 views, grouped by ``by``, with confidence interval ``[low, high]``.

    A user's events are correlated, so treating them as independent trials would understate the
    uncertainty. ``standard_error`` is that of a ratio of sums over independent users, so a shared
    account correctly increases it. The rate is null without views; the error is null with one user.
    """
    if not 0 < confidence_level < 1:
        raise ValueError("the level must lie between 0 and 1")
    views = col("views").cast("double")
    purchases = col("purchases").cast("double")
    group_stats = (
        aggregate_measures(features, by, "user_id")
        .groupBy(by)
        .agg(
            count("*").alias("users"),
            *sum_columns("views", "purchases"),
            var_samp(views).alias("views_spread"),
            var_samp(purchases).alias("purchases_spread"),
            covar_samp(views, purchases).alias("shared_spread"),
        )
    )
    rate = try_divide(purchases, views)
    residual_variance = col("purchases_spread") + rate * (
        rate * col("views_spread") - 2 * col("shared_spread")
    )
    # Floating-point error can make a zero variance slightly negative.
    standard_error = try_divide(sqrt(col("users") * F.abs(residual_variance)), views)
    margin = NormalDist().inv_cdf((1 + confidence_level) / 2) * standard_error
    return group_stats.select(
        by,
        "users",
        "views",
        "purchases",
        (100 * rate).alias("view_to_purchase"),
        (100 * standard_error).alias("standard_error"),
        when(margin > rate, 0.0).otherwise(100 * (rate - margin)).alias("low"),
        (100 * (rate + margin)).alias("high"),
    )
