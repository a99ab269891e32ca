"""Purchase revenue by brand, product and price band. Ties go to the smaller name or id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
)

from tillscope.functions.money import mean_dollars, price_or_zero, to_cents, to_dollars
from tillscope.functions.rates import percent_if_positive
from tillscope.operators.cleaning import is_complete, filter_purchases
from tillscope.operators.ordering import rank_all, top_k
from tillscope.operators.tallies import revenue, sum_columns, aggregate_measures
from tillscope.rules import UNKNOWN
from tillscope.storage.scratch import materialize


def aggregate_sales(features: DataFrame, *by: str | Column) -> DataFrame:
    """Compute ``num_sales`` and ``revenue_cents`` for each group with at least one purchase."""
    totals = aggregate_measures(filter_purchases(features), *by).withColumnRenamed(
        "total_events", "num_sales"
    )
    return totals.drop("views", "carts", "purchases")


def revenue_order(tie_breaker: str) -> list[Column]:
    """Return the sort order for revenue rankings: ``revenue`` descending, then ``tie_breaker``."""
    return [desc("revenue"), asc(tie_breaker)]


def top_brands(features: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by revenue, with their sales count and average sale value."""
    avg_sale = mean_dollars(col("revenue_cents"), col("num_sales")).alias("avg_sale")
    brands = aggregate_sales(features, "brand").select(
        "brand", revenue(), "num_sales", avg_sale
    )
    ranked = top_k(brands, revenue_order("brand"), k)
    return ranked.select("brand", "position", "revenue", "num_sales", "avg_sale")


def brand_revenue(features: DataFrame) -> DataFrame:
    """Return the revenue and rank of each brand with sales."""
    brands = aggregate_sales(features, "brand").select("brand", revenue())
    return rank_all(brands, revenue_order("brand")).select(
        "brand", "revenue", "position"
    )


def revenue_by_price_category(features: DataFrame) -> DataFrame:
    """Return the revenue of each price band with sales."""
    return aggregate_sales(features, "price_category").select(
        "price_category", revenue()
    )


def top_products_per_brand(features: DataFrame, k: int = 3) -> DataFrame:
    """Return each brand's top ``k`` products by revenue, with their share of the brand's revenue.

    The brand's subtotal row is ranked first so that it survives the top-k filter, which avoids a
    second scan and a join on brand.
    """
    product_keys = ["brand", "product_id"]
    totals = (
        filter_purchases(features)
        .groupingSets([product_keys, ["brand"]], *product_keys)
        .agg(
            (grouping("product_id") == 1).alias("is_subtotal"),
            to_dollars(F.sum(to_cents(col("price")))).alias("revenue"),
            count("*").alias("num_sales"),
        )
    )
    ranked = top_k(
        totals, [desc("is_subtotal"), *revenue_order("product_id")], k + 1, ["brand"]
    )
    subtotal = F.max(when(col("is_subtotal"), col("revenue")))
    return (
        ranked.withColumn("subtotal", subtotal.over(Window.partitionBy("brand")))
        .where(~col("is_subtotal"))
        .select(
            *product_keys,
            (col("position") - 1).alias("position"),
            "revenue",
            "num_sales",
            percent_if_positive(col("revenue"), col("subtotal")).alias(
                "brand_share_pct"
            ),
        )
    )


def product_pareto(features: DataFrame) -> DataFrame:
    """Rank products by revenue, with cumulative revenue and its share of the total."""
    products = aggregate_sales(features, "product_id").select("product_id", revenue())
    products = products.withColumn("cents", to_cents(col("revenue")))
    cumulative_cents = col("running_cents")
    return rank_all(products, revenue_order("product_id"), ["cents"]).select(
        "product_id",
        "revenue",
        "position",
        to_dollars(cumulative_cents).alias("cumulative_revenue"),
        percent_if_positive(cumulative_cents, col("all_cents")).alias("cumulative_pct"),
    )


def backfilled_brand_revenue(raw_events: DataFrame) -> DataFrame:
    """Compute brand revenue, backfilling missing brands with each product's most frequent brand.

    Takes raw events because cleaning hides which brands were missing. The backfill runs on totals
    per product and brand, which avoids an event-level join skewed by best-selling products.
    """
    valid_events = raw_events.where(is_complete()).withColumn(
        "price", price_or_zero(col("price"))
    )
    product_brand_totals = materialize(
        aggregate_measures(valid_events, "product_id", "brand")
        .withColumnRenamed("purchases", "num_sales")
        .drop("views", "carts")
    )
    has_brand = isnotnull("brand")
    modal_brand = F.min(when(has_brand, struct(-col("total_events"), "brand")))["brand"]
    unbranded = product_brand_totals.groupBy("product_id").agg(
        modal_brand.alias("brand"),
        *(
            F.sum(when(~has_brand, col(c))).alias(c)
            for c in ("num_sales", "revenue_cents")
        ),
    )
    backfilled = unbranded.withColumn(
        "recovered_sales", when(has_brand, col("num_sales"))
    )
    return (
        product_brand_totals.where(has_brand)
        .unionByName(backfilled, allowMissingColumns=True)
        .where(col("num_sales") > 0)
        .groupBy(coalesce("brand", lit(UNKNOWN)).alias("brand"))
        .agg(*sum_columns("revenue_cents", "num_sales", "recovered_sales"))
        .select("brand", revenue(), "num_sales", "recovered_sales")
    )
