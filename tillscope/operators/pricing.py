"""How conversion responds when a product's price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lag,
    rint,
    struct,
    when,
)

from tillscope.functions.clock import week_start
from tillscope.functions.labels import first_match, price_band
from tillscope.functions.money import is_valid_price
from tillscope.functions.rates import percent
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.tallies import sum_columns, aggregate_measures
from tillscope.rules import PRICE_BANDS, PriceBands


def modal_price() -> Column:
    """Aggregate per-``price`` event counts to the most frequent valid price, the lowest on ties."""
    price = col("price")
    return F.min(when(is_valid_price(price), struct(-col("total_events"), price)))[
        "price"
    ]


def price_change_response(
    features: DataFrame,
    min_change_pct: float = 2,
    bands: PriceBands = PRICE_BANDS,
    max_factor: float = 10,
) -> DataFrame:
    """Compare week-over-week conversion for a price ``cut``, a ``rise`` and a ``steady`` price.

    Each product is compared across two consecutive weeks and grouped by the earlier price's band.
    The weekly price is the :func:`modal_price`, which is robust to outliers. A change of at most
    ``min_change_pct`` counts as steady. Changes beyond a factor of ``max_factor`` are excluded,
    since they indicate that one of the weeks had only an erroneous price.
    """
    product_weeks = (
        aggregate_measures(
            filter_dated(features),
            "product_id",
            week_start(col("event_date")).alias("week"),
            "price",
        )
        .groupBy("product_id", "week")
        .agg(*sum_columns("views", "purchases"), modal_price().alias("price"))
        .where(isnotnull("price"))
        .select(
            "product_id", struct("week", "price", "views", "purchases").alias("after")
        )
    )
    before, after = col("before"), col("after")
    price_ratio = after["price"] / before["price"]
    # Round to six decimals so floating-point error cannot push a change over the threshold.
    change_pct = rint(1e8 * (price_ratio - 1)) / 1e6
    change_rules = [
        (change_pct < -min_change_pct, "cut"),
        (change_pct > min_change_pct, "rise"),
    ]

    def funnel_aggregates(period: str) -> list[Column]:
        views = F.sum(f"{period}.views")
        purchases = F.sum(f"{period}.purchases")
        metrics = {
            "views": views,
            "purchases": purchases,
            "view_to_purchase": percent(purchases, views),
        }
        return [value.alias(f"{name}_{period}") for name, value in metrics.items()]

    product_window = Window.partitionBy("product_id").orderBy("after.week")
    return (
        product_weeks.withColumn("before", lag("after").over(product_window))
        .where(datediff(after["week"], before["week"]) == 7)
        .where(price_ratio.between(1 / max_factor, max_factor))
        .groupBy(
            price_band(before["price"], bands).alias("price_category"),
            first_match(change_rules, "steady").alias("price_move"),
        )
        .agg(
            count("*").alias("product_weeks"),
            *funnel_aggregates("before"),
            *funnel_aggregates("after"),
        )
    )
