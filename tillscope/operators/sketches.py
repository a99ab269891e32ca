"""Estimates from mergeable sketches, for when exact results would shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    substring_index,
    when,
)

from tillscope.functions.events import is_event
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.trailing import explode_trailing_days
from tillscope.rules import FUNNEL_EVENTS, VIEW


def estimate_distinct(column: str, precision: int = 12) -> Column:
    """Return a HyperLogLog count aggregate with a standard error of ``1.04 / sqrt(2**precision)``.

    The sketch stays sparse and near-exact at low cardinality, so the many small groups do not
    allocate the registers that the few large ones need.
    """
    return hll_sketch_estimate(hll_sketch_agg(column, precision))


def brand_reach(features: DataFrame) -> DataFrame:
    """Return each brand's exact event count and approximate distinct users and products."""
    return features.groupBy("brand").agg(
        count("*").alias("total_events"),
        estimate_distinct("user_id").alias("approx_users"),
        estimate_distinct("product_id").alias("approx_products"),
    )


def user_unique_products(features: DataFrame) -> DataFrame:
    """Compute each user's exact event count and approximate distinct products in one shuffle."""
    return features.groupBy("user_id").agg(
        count("*").alias("total_events"),
        estimate_distinct("product_id").alias("approx_unique_products"),
    )


def active_users(
    features: DataFrame, window_days: Sequence[int] = (1, 7, 30), precision: int = 14
) -> DataFrame:
    """Estimate each day's distinct users over trailing ``window_days`` from daily sketches."""
    daily_sketches = (
        filter_dated(features)
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", precision).alias("sketch"),
        )
    )
    age = col("age")

    def estimate_users(days: int) -> Column:
        merged = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"users_{days}d")

    same_day_events = F.max(when(age == 0, col("events"))).alias("total_events")
    return (
        explode_trailing_days(daily_sketches, max(window_days))
        .groupBy("event_date")
        .agg(same_day_events, *map(estimate_users, window_days))
        .where(isnotnull("total_events"))
    )


def price_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price quantiles per department and funnel event (rank error ``1 / accuracy``)."""
    department = substring_index("category_code", ".", 1).alias("department")
    quantiles = percentile_approx("price", [pct / 100 for pct in percentiles], accuracy)
    return (
        features.where(col("event_type").isin(*FUNNEL_EVENTS))
        .groupBy(department, "event_type")
        .agg(
            count("*").alias("n"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def hot_products(features: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of all views, without shuffling the long tail.

    A frequent-items sketch with ``2 / min_share`` counters finds candidates with no false
    negatives. A second pass counts the candidates and groups all other products under a null key.
    """
    views = features.where(is_event(VIEW))
    (candidates,) = views.freqItems(["product_id"], support=min_share / 2).first()
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = views.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("approx_views")
    )
    total = F.sum("approx_views").over(Window.partitionBy())
    return counts.withColumn("total_views", total).where(
        isnotnull("product_id")
        & (col("approx_views") / col("total_views") >= min_share)
    )
