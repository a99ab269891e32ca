"""Recommend popular products based on each user's department affinity.

A product's score is the probability that the user chooses its department, times its share of that
department's visitors. The order within a department is therefore the same for all users, and a
user's best unseen products are at the top of either their own departments' rankings or the global
ranking. Scoring only those candidates gives an exact result. The ``shelf`` column holds a ranking's
scope: a department or the global scope.

The first page of a ranking is enough for almost all users. It is broadcast, and the products a user
has seen on it are stored as a 64-bit mask, so candidates are generated and filtered within the
user's partition without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    getbit,
    inline,
    isnull,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from tillscope.operators.joins import join_summary, prefilter_by_keys
from tillscope.operators.ordering import running_totals, top_k
from tillscope.operators.sizing import repartition_by_row_count
from tillscope.rules import UNKNOWN
from tillscope.schemas import USER_PRODUCT_KEY
from tillscope.storage.scratch import materialize

# Scope of the global ranking. Department names never contain a dot, so this cannot collide.
_GLOBAL_SCOPE = "."

# Products per ranking page, one for each bit of a long.
_PAGE_SIZE = 64

# Maximum number of scopes whose first page is broadcast.
MAX_BROADCAST_SCOPES = 2_000


def recommend_products(
    features: DataFrame,
    k: int = 10,
    prior: float = 3.0,
    broadcast_shelves: int = MAX_BROADCAST_SCOPES,
) -> DataFrame:
    """Return each user's top ``k`` unseen products, with ``position`` and ``score``.

    All event types count, but each user counts once per product, so bots and shared accounts cannot
    inflate popularity. A user's affinity is their seen product count per department, smoothed with
    ``prior`` pseudo-counts that follow the global distribution. Ties go to the smaller
    ``product_id``. Scopes outside the ``broadcast_shelves`` most visited require a shuffle, which
    does not affect the result.
    """
    if prior <= 0:
        raise ValueError("the prior must be positive")
    seen_pairs = materialize(features.select(*USER_PRODUCT_KEY).distinct())
    products = materialize(
        seen_pairs.groupBy("product_id")
        .agg(count("*").alias("visitors"))
        .join(_product_departments(features), "product_id")
    )
    pair_count = products.agg(F.sum("visitors")).first()[0] or 1
    ranked = materialize(_rank_products(products))
    top_scopes = top_k(
        ranked.where(col("place") == 0),
        [desc("all_visitors"), "shelf"],
        broadcast_shelves,
    )
    top_products = materialize(
        ranked.where(col("place") < _PAGE_SIZE).join(
            broadcast(top_scopes), "shelf", "left_semi"
        )
    )
    affinities = materialize(_user_affinities(seen_pairs, products, top_products))

    # The "seen" bitmask is null for scopes that are not broadcast.
    fits_first_page = (bit_count("seen") + k <= _PAGE_SIZE).eqNullSafe(True)
    fallback = _top_unseen_products(
        affinities.where(~fits_first_page).drop("seen"), ranked, seen_pairs, k
    )
    user_scopes = affinities.where(fits_first_page).unionByName(
        fallback, allowMissingColumns=True
    )
    # Deduplicate products found in both scopes. The department weight is correct and never lower.
    candidates = (
        _candidate_products(
            repartition_by_row_count(user_scopes, ["user_id"], k * affinities.count()),
            top_products,
            k,
            prior / pair_count,
        )
        .groupBy(*USER_PRODUCT_KEY, "all_met")
        .agg(F.max("weight").alias("weight"))
    )
    top_candidates = top_k(
        candidates, [desc("weight"), "product_id"], k, within=["user_id"]
    )
    scored = top_candidates.select(
        *USER_PRODUCT_KEY, (col("weight") / (col("all_met") + prior)).alias("score")
    )
    # Re-rank, because floating-point division can turn nearly equal weights into tied scores.
    recommendations = top_k(
        scored, [desc("score"), "product_id"], k, within=["user_id"]
    )
    return recommendations.select("user_id", "position", "product_id", "score")


def mark_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add a ``hit`` column indicating whether the user-product pair appears in ``holdout``."""
    holdout_pairs = holdout.select(*USER_PRODUCT_KEY, lit(True).alias("hit")).distinct()
    marked = recommendations.join(holdout_pairs, list(USER_PRODUCT_KEY), "left").fillna(
        {"hit": False}
    )
    return marked.select(*recommendations.columns, "hit")


def _product_departments(features: DataFrame) -> DataFrame:
    """Return each product's most frequent top-level category, preferring non-missing values."""
    department = lower(trim(substring_index("category_code", ".", 1))).alias(
        "department"
    )
    is_missing = col("department").isin(UNKNOWN, "")
    modal_department = F.min(struct(is_missing, -col("count"), "department"))[
        "department"
    ]
    department_counts = features.groupBy("product_id", department).count()
    return department_counts.groupBy("product_id").agg(
        modal_department.alias("department")
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("department", lit(_GLOBAL_SCOPE))))


def _rank_products(products: DataFrame) -> DataFrame:
    """Rank products per scope, adding a zero-based ``place`` and the scope's ``all_visitors``."""
    ranked = running_totals(
        _explode_scopes(products).withColumn("products", lit(1)),
        [desc("visitors"), "product_id"],
        ["products", "visitors"],
        within=["shelf"],
    )
    rank = (col("running_products") - 1).alias("place")
    return ranked.select("shelf", "all_visitors", rank, "product_id", "visitors")


def _collect_ranked_products(ranked: DataFrame, *by: Column | str) -> DataFrame:
    """Collect products into one rank-ordered array per scope and group."""
    entries = sort_array(collect_list(struct("place", "product_id", "visitors")))
    return ranked.groupBy("shelf", "all_visitors", *by).agg(entries.alias("entries"))


def _user_affinities(
    seen_pairs: DataFrame, products: DataFrame, top_products: DataFrame
) -> DataFrame:
    """Count seen products per user and scope (``met``), with a first-page bitmask (``seen``)."""
    rank_bit = call_function("shiftleft", lit(1).cast("long"), col("place").cast("int"))
    broadcast_scopes = top_products.where(col("place") == 0).select(
        "shelf", lit(True).alias("is_led")
    )
    return (
        _explode_scopes(join_summary(seen_pairs, products, ["product_id"], "visitors"))
        .join(broadcast(top_products), ["shelf", "product_id"], "left")
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("met"), bit_or(rank_bit).alias("seen"))
        .join(broadcast(broadcast_scopes), "shelf", "left")
        .withColumn("seen", when(col("is_led"), zeroifnull("seen")))
        .drop("is_led")
    )


def _top_unseen_products(
    affinities: DataFrame, ranked: DataFrame, seen_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unseen products per user and scope, reading as many pages as needed."""
    pages = _collect_ranked_products(
        ranked, floor(col("place") / _PAGE_SIZE).alias("page")
    )
    last_page = floor((col("met") + k - 1) / _PAGE_SIZE)
    page_requests = affinities.withColumn("page", explode(sequence(lit(0), last_page)))
    join_keys = ["shelf", "page"]
    # Repartition before exploding pages to avoid skew: a shared account reads nearly every page.
    page_requests = materialize(page_requests.repartition("user_id", *join_keys))
    requested_pages = materialize(
        pages.join(
            page_requests.groupBy(*join_keys).agg(count("*").alias("readers")),
            join_keys,
        )
    )
    user_pages = join_summary(page_requests, requested_pages, join_keys, "readers")
    exploded = user_pages.select(*affinities.columns, "all_visitors", inline("entries"))
    unseen = exploded.join(
        prefilter_by_keys(seen_pairs, page_requests.select("user_id")),
        list(USER_PRODUCT_KEY),
        "left_anti",
    )
    return _collect_ranked_products(
        top_k(unseen, ["place"], k, within=["user_id", "shelf"]), "user_id", "met"
    )


def _candidate_products(
    user_scopes: DataFrame, top_products: DataFrame, k: int, base_affinity: float
) -> DataFrame:
    """Return the unseen products that could be in a user's top ``k``, with their ``weight``.

    Rows of ``user_scopes`` with null ``entries`` use the broadcast first page. Its leading ``k``
    plus seen-count entries include at least ``k`` unseen products, so the weight of the last one is
    a lower bound for pruning candidates across all of the user's scopes.
    """
    first_pages = _collect_ranked_products(top_products).toDF(
        "shelf", "shelf_visitors", "first_page"
    )
    thresholds = top_products.select("shelf", col("place") + 1, "visitors").toDF(
        "shelf", "reach", "bar"
    )
    share = col("met") / coalesce("all_visitors", "shelf_visitors")
    affinity = when(col("shelf") != _GLOBAL_SCOPE, share).otherwise(0) + base_affinity
    user_window = Window.partitionBy("user_id")
    weighted_scopes = (
        user_scopes.withColumn("reach", bit_count("seen") + k)
        .join(broadcast(first_pages.drop("first_page")), "shelf", "left")
        .join(broadcast(thresholds), ["shelf", "reach"], "left")
        .withColumn("draw", affinity)
        .select(
            *("user_id", "shelf", "seen", "reach", "entries", "draw"),
            F.max("met").over(user_window).alias("all_met"),
            F.max(zeroifnull("bar") * col("draw")).over(user_window).alias("least"),
        )
    )
    entries = coalesce("entries", F.slice("first_page", 1, col("reach")))
    is_unseen = when(isnull("seen"), True).otherwise(getbit("seen", "place") == 0)
    return (
        weighted_scopes.join(broadcast(first_pages), "shelf", "left")
        .select("user_id", "seen", "draw", "all_met", "least", inline(entries))
        .withColumn("weight", col("visitors") * col("draw"))
        .where(is_unseen & (col("weight") >= col("least")))
    )
