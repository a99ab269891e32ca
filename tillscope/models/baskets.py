"""Frequent itemset mining over the brands each customer purchased."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    try_divide,
)

from tillscope.operators.cleaning import filter_purchases
from tillscope.operators.joins import join_summary
from tillscope.rules import UNKNOWN
from tillscope.storage.scratch import materialize


def frequent_brand_sets(
    features: DataFrame, min_buyers: int = 5, one_in: int = 500
) -> DataFrame:
    """Return sets of known brands with at least ``min_buyers`` buyers and ``1 / one_in`` support.

    The result is exact. Single brands are counted directly. An infrequent brand cannot be part of
    a frequent itemset, so these are filtered out before baskets are built, which bounds even a
    shared account's basket by the number of frequent brands. FP-growth then mines the baskets with
    at least two brands, without enumerating the combinations in each basket.
    """
    purchases = filter_purchases(features).where(col("brand") != UNKNOWN)
    user_brands = materialize(purchases.select("user_id", "brand").distinct())
    basket_count = user_brands.select("user_id").distinct().count()
    min_count = max(min_buyers, math.ceil(basket_count / one_in))

    frequent_brands = (
        user_brands.groupBy("brand").count().where(col("count") >= min_count)
    )
    itemsets = frequent_brands.select(
        array("brand").alias("brands"), col("count").alias("buyers")
    )
    baskets = materialize(
        join_summary(user_brands, frequent_brands, ["brand"], "count")
        .groupBy("user_id")
        .agg(collect_list("brand").alias("items"))
        .where(size("items") > 1)
    )
    multi_brand_count = baskets.count()
    if multi_brand_count >= min_count:
        # FP-growth converts minSupport back to a count; subtract 0.5 to allow for rounding error.
        mined_itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / multi_brand_count)
            .fit(baskets)
            .freqItemsets
        )
        itemsets = itemsets.union(
            mined_itemsets.where(size("items") > 1).select(sort_array("items"), "freq")
        )
    return itemsets.select(
        "brands",
        size("brands").alias("set_size"),
        "buyers",
        try_divide("buyers", lit(basket_count)).alias("support"),
    )
