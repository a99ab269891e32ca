"""Adapters that map other source schemas to the schema the analyses expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillscope.functions.events import is_event
from tillscope.functions.money import price_or_zero
from tillscope.functions.parsing import parse_json_integer
from tillscope.rules import CART, PURCHASE
from tillscope.schemas import INTERACTIONS


def interactions_from_events(
    events: DataFrame,
    catalogue: DataFrame,
    product_id_key: str = "k",
    cart_event: str = "click",
) -> DataFrame:
    """Map each event to a raw interaction, enriched with brand and category from the catalogue.

    The product id is read from the key ``product_id_key`` of the JSON in ``props``. The catalogue
    can grow large, so the join has no broadcast hint. Spark auto-broadcasts it while it is small;
    beyond that, adaptive query execution splits partitions skewed by best sellers or null ids.
    """
    interactions = events.select(
        "event_id",
        col("ts").alias("event_time"),
        when(is_event(cart_event), CART)
        .otherwise(col("event_type"))
        .alias("event_type"),
        parse_json_integer(col("props"), product_id_key).alias("product_id"),
        col("value").alias("price"),
        "user_id",
    )
    products = catalogue.select(
        col("p_partkey").alias("product_id"),
        col("p_type").alias("category_code"),
        col("p_brand").alias("brand"),
    )
    return interactions.join(products, "product_id", "left").select(
        "event_id", *INTERACTIONS.names
    )


def purchases_from_orders(
    orders: DataFrame, customer: str, time: str, amount: str
) -> DataFrame:
    """Map each order with a non-null customer to a purchase event for the customer operators."""
    return orders.where(col(customer).isNotNull()).select(
        col(customer).alias("user_id"),
        lit(PURCHASE).alias("event_type"),
        col(time).cast("date").alias("event_date"),
        price_or_zero(col(amount)).alias("price"),
    )
