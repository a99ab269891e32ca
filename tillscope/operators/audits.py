"""Measure the revenue impact of suspicious values that cleaning leaves unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, lower, struct, trim

from tillscope.functions.labels import first_match
from tillscope.functions.money import to_cents, to_dollars
from tillscope.operators.joins import join_summary
from tillscope.operators.pricing import modal_price
from tillscope.operators.tallies import revenue, sum_columns, aggregate_measures
from tillscope.storage.scratch import materialize


def brand_spellings(features: DataFrame) -> DataFrame:
    """Find brand names that differ only in case, surrounding spaces or Unicode normalisation.

    Rankings treat these as separate brands. Each variant is returned with its brand's most common
    spelling and combined revenue. Invisible characters, such as a soft hyphen, are also ignored.
    Lookalike characters, such as ``2`` and superscript two (U+00B2), remain distinct.
    """
    brand_window = Window.partitionBy(collate(lower(trim("brand")), "UNICODE"))
    modal_spelling = F.min(struct(-col("total_events"), "brand")).over(brand_window)[
        "brand"
    ]
    spellings = aggregate_measures(features, "brand").select(
        "brand",
        modal_spelling.alias("usual_spelling"),
        count("*").over(brand_window).alias("spellings"),
        "total_events",
        revenue(),
        to_dollars(F.sum("revenue_cents").over(brand_window)).alias("merged_revenue"),
    )
    return spellings.where(col("spellings") > 1)


def price_audit(features: DataFrame, outlier_factor: float = 10) -> DataFrame:
    """Aggregate events and revenue by how each price compares with its product's modal price.

    A finite price off by more than a factor of ``outlier_factor`` is ``too_high`` or ``too_low``.
    ``usual_revenue`` values the same purchases at the modal price, where one exists.
    """
    price = col("price")
    reference_price = col("usual_price")
    product_prices = materialize(aggregate_measures(features, "product_id", "price"))
    modal_prices = product_prices.groupBy("product_id").agg(
        modal_price().alias("usual_price"), count("*").alias("prices")
    )
    price_checks = [
        (F.abs(price) == float("inf"), "infinite"),
        (price < 0, "negative"),
        (price == 0, "zero_or_missing"),
        (price > reference_price * outlier_factor, "too_high"),
        (price * outlier_factor < reference_price, "too_low"),
    ]
    reference_revenue = to_dollars(col("usual_cents")).alias("usual_revenue")
    return (
        join_summary(product_prices, modal_prices, ["product_id"], "prices")
        .withColumn("usual_cents", col("purchases") * to_cents(reference_price))
        .groupBy(first_match(price_checks, "plausible").alias("finding"))
        .agg(*sum_columns("total_events", "purchases", "revenue_cents", "usual_cents"))
        .select("finding", "total_events", "purchases", revenue(), reference_revenue)
    )
