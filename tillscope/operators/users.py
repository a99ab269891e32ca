"""Per-user behaviour features and purchase labels.

Features are derived from mergeable totals, so batch jobs, nightly upserts and streams share one
definition. Distinct products are counted by grouping on user and product first, which distributes
even the most active account across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnull,
    lit,
    when,
)

from tillscope.functions.events import count_events, is_event
from tillscope.functions.money import mean_dollars, to_cents
from tillscope.functions.rates import view_to_purchase
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.customers import cutoff_date
from tillscope.operators.joins import prefilter_by_keys
from tillscope.operators.ordering import running_totals
from tillscope.operators.tallies import (
    FUNNEL_COUNTS,
    MEASURES,
    revenue,
    sum_columns,
    aggregate_measures,
)
from tillscope.rules import CART, HORIZON_DAYS, PURCHASE, VIEW
from tillscope.schemas import USER_PRODUCT_KEY

# Input columns of the purchase models, in feature vector order.
FEATURES = (
    "total_events",
    "unique_products",
    "view_count",
    "cart_count",
    "weekend_activity",
    "avg_price",
    "max_price",
    "engagement_score",
    "cart_rate",
)
LABEL = "purchased"

# Weight of a cart event relative to a view in the engagement score.
CART_WEIGHT = 2

# Totals merged with sum. The only other total, max_price, is merged with max.
ADDITIVE_TOTALS = (
    "total_events",
    "unique_products",
    "view_count",
    "cart_count",
    "weekend_activity",
    "price_cents",
)


def user_features(features: DataFrame) -> DataFrame:
    """Compute each user's features over all their events, with the purchase count and label.

    These features include purchase events, which leaks the label; see :func:`leak_free_user_features`.
    """
    users = _aggregate_user_features(
        features, lit(True), count_events(PURCHASE).alias("purchase_count")
    )
    return users.select("user_id", *FEATURES, "purchase_count", label())


def leak_free_user_features(features: DataFrame) -> DataFrame:
    """Compute features from non-purchase events, using purchases only for the label.

    Users with only purchase events are excluded, since their empty features would leak the label.
    """
    purchase_count = count_events(PURCHASE).alias("purchase_count")
    users = _aggregate_user_features(
        features, ~is_event(PURCHASE), purchase_count
    ).where(col("total_events") > 0)
    return users.select("user_id", *FEATURES, label())


def point_in_time_features(
    features: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute features as of ``horizon_days`` before the log ends, labelled by later purchases."""
    return features_as_of(features, cutoff_date(features, horizon_days), horizon_days)


def features_as_of(features: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Compute features up to the constant date ``cutoff``, labelled by purchases in the horizon."""
    event_date = col("event_date")
    events = filter_dated(features).where(event_date <= date_add(cutoff, horizon_days))
    purchase_count = count_if(is_event(PURCHASE) & (event_date > cutoff)).alias(
        "purchase_count"
    )
    users = _aggregate_user_features(
        events, event_date <= cutoff, purchase_count
    ).where(col("total_events") > 0)
    return users.select("user_id", cutoff.alias("cutoff_date"), *FEATURES, label())


def active_user_features(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute features over both inputs for each user who is active in ``uploads``.

    Almost all history for other users is filtered out at scan time, before any shuffle.
    """
    history = prefilter_by_keys(history, uploads.select("user_id"))
    is_active = bool_or("is_current").alias("is_active")
    users = _aggregate_user_features(
        _union_periods(history, uploads), lit(True), is_active
    )
    return users.where("is_active").select("user_id", *FEATURES)


def features_before_and_after(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute user features before and after ``uploads``, distinguished by ``is_current``.

    False rows cover every user in ``history``, using only that input. True rows match
    :func:`active_user_features`. The history is aggregated only once, because the current totals
    are derived incrementally by adding the uploads.
    """
    events = _union_periods(history, uploads)
    first_seen = events.groupBy(*USER_PRODUCT_KEY).agg(
        bool_and("is_current").alias("is_current")
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("is_current")
    cumulative_sums = {
        name: F.sum(name).over(cumulative_window) for name in ADDITIVE_TOTALS
    }
    totals = incremental_totals(
        events, first_seen, by=["user_id", "is_current"]
    ).withColumns(
        {**cumulative_sums, "max_price": F.max("max_price").over(cumulative_window)}
    )
    return derive_features(totals).select("user_id", "is_current", *FEATURES)


def incremental_totals(
    features: DataFrame,
    new_products: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute increments to each user's totals, plus ``extra_aggs``, from a batch or stream.

    ``new_products`` holds the distinct user-product pairs in ``features`` not seen before.
    """
    new_pairs = new_products.select(*by, lit(True).alias("is_sighting"))
    return (
        features.unionByName(new_pairs, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            count("is_sighting").alias("unique_products"),
            *_row_totals(isnull("is_sighting")),
            *extra_aggs,
        )
    )


def derive_features(totals: DataFrame) -> DataFrame:
    """Add the features computed as ratios or weighted sums of a user's totals."""
    views = col("view_count")
    carts = col("cart_count")
    return totals.withColumns(
        {
            "avg_price": mean_dollars(col("price_cents"), col("total_events")),
            "engagement_score": views + CART_WEIGHT * carts,
            "cart_rate": carts / (views + 1),
        }
    )


def label() -> Column:
    """Return the label column: 1 if ``purchase_count`` is positive, otherwise 0."""
    return (col("purchase_count") > 0).cast("int").alias(LABEL)


def heavy_user_impact(features: DataFrame, threshold_percentile: int = 99) -> DataFrame:
    """Compare the funnel and revenue of the most active users with those of all other users.

    Heavy users are above ``threshold``, the exact ``threshold_percentile`` of events per user.
    """
    activity_histogram = (
        aggregate_measures(features, "user_id")
        .groupBy(col("total_events").alias("activity"))
        .agg(count("*").alias("users"), *sum_columns(*MEASURES))
    )
    less_active_users = col("running_users") - col("users")
    is_heavy = 100 * less_active_users >= threshold_percentile * col("all_users")
    cumulative_histogram = running_totals(activity_histogram, ["activity"], ["users"])
    threshold = cumulative_histogram.where(~is_heavy).agg(F.max("activity")).scalar()
    return (
        cumulative_histogram.groupBy(
            when(is_heavy, "heavy").otherwise("regular").alias("user_group")
        )
        .agg(*sum_columns("users", *MEASURES))
        .select(
            "user_group",
            threshold.alias("threshold"),
            "users",
            "total_events",
            *FUNNEL_COUNTS,
            revenue(),
            view_to_purchase(),
        )
    )


def _union_periods(history: DataFrame, uploads: DataFrame) -> DataFrame:
    current = uploads.withColumn("is_current", lit(True))
    historical = history.withColumn("is_current", lit(False))
    return historical.unionByName(current, allowMissingColumns=True)


def _row_totals(condition: Column) -> list[Column]:
    """Return aggregates over rows matching ``condition`` for all totals but ``unique_products``."""
    price = when(condition, col("price"))
    return [
        count_if(condition).alias("total_events"),
        count_if(condition & is_event(VIEW)).alias("view_count"),
        count_if(condition & is_event(CART)).alias("cart_count"),
        count_if(condition & (col("is_weekend") == 1)).alias("weekend_activity"),
        F.sum(to_cents(price)).alias("price_cents"),
        F.max(price).alias("max_price"),
    ]


def _aggregate_user_features(
    features: DataFrame, condition: Column, *extra_aggs: Column
) -> DataFrame:
    unique_products = count_distinct(when(condition, col("product_id"))).alias(
        "unique_products"
    )
    return derive_features(
        features.groupBy("user_id").agg(
            unique_products, *_row_totals(condition), *extra_aggs
        )
    )
