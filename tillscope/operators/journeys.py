"""Follow each user and product through time: view, cart, purchase.

No pair's history is gathered or sorted. It is reduced to a few milestones, such as the first cart,
and the rows that need comparing meet these through :func:`~tillscope.operators.joins.join_summary`.
Equal times count as being in order, and undated rows are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillscope.functions.clock import whole_seconds_between
from tillscope.functions.events import count_events, event_time_if
from tillscope.functions.money import to_cents, to_dollars
from tillscope.functions.rates import percent
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.joins import join_summary
from tillscope.operators.ordering import running_totals
from tillscope.operators.tallies import sum_columns
from tillscope.rules import CART, FUNNEL_EVENTS, PURCHASE, VIEW
from tillscope.schemas import USER_PRODUCT_KEY
from tillscope.storage.scratch import materialize


def ordered_funnel(features: DataFrame) -> DataFrame:
    """How many user-product pairs, and users, get from view to cart to purchase in that order."""
    by_pair = _filter_dated_events(features, *FUNNEL_EVENTS).groupBy(*USER_PRODUCT_KEY)
    pairs = by_pair.agg(
        F.min(event_time_if(VIEW)).alias("first_view"),
        F.max(event_time_if(CART)).alias("last_cart"),
        F.max(event_time_if(PURCHASE)).alias("last_purchase"),
        count_events(CART).alias("carts"),
    )
    # The milestones settle the first two stages. The third needs a cart between the first view and
    # the last purchase, so only the pairs that may have one keep their identity.
    carted = col("last_cart") >= col("first_view")
    may_finish = carted & (col("last_purchase") >= col("first_view"))
    candidate = when(
        may_finish, struct("product_id", "first_view", "last_purchase", "carts")
    )
    started = materialize(
        pairs.where(isnotnull("first_view"))
        .groupBy("user_id", candidate.alias("candidate"))
        .agg(count("*").alias(VIEW), count_if(carted).alias(CART))
    )
    candidates = started.where(isnotnull("candidate")).select("user_id", "candidate.*")
    finished = (
        join_summary(
            _materialise_events(features, CART), candidates, USER_PRODUCT_KEY, "carts"
        )
        .where(col("event_time").between(col("first_view"), col("last_purchase")))
        .select(*USER_PRODUCT_KEY, lit(1).alias(PURCHASE))
        .distinct()
    )
    users = started.unionByName(finished, allowMissingColumns=True).groupBy("user_id")
    totals = users.agg(*sum_columns(*FUNNEL_EVENTS)).agg(
        *sum_columns(*FUNNEL_EVENTS),
        *(count_if(col(stage) > 0).alias(f"{stage}_users") for stage in FUNNEL_EVENTS),
    )
    carried_on = [
        lit(None).cast("double"),
        *(
            percent(col(stage), col(previous))
            for previous, stage in pairwise(FUNNEL_EVENTS)
        ),
    ]
    stages = (
        struct(
            lit(stage).alias("stage"),
            lit(position).alias("position"),
            col(stage).alias("pairs"),
            col(f"{stage}_users").alias("users"),
            share.alias("pct_of_previous"),
        )
        for position, (stage, share) in enumerate(
            zip(FUNNEL_EVENTS, carried_on), start=1
        )
    )
    return totals.select(inline(array(*stages)))


def direct_buys(features: DataFrame) -> DataFrame:
    """Per brand, the purchases that no cart of the same user and product came before."""
    first_cart = F.min(event_time_if(CART)).alias("first_cart")
    bought = _with_milestone(features, PURCHASE, ["brand", "price"], CART, first_cart)
    direct = isnull("first_cart") | (col("first_cart") > col("event_time"))
    direct_cents = when(direct, to_cents(col("price"))).otherwise(0.0)
    return bought.groupBy("brand").agg(
        count("*").alias("purchases"),
        count_if(direct).alias("direct_purchases"),
        percent(count_if(direct), count("*")).alias("direct_pct"),
        to_dollars(F.sum(direct_cents)).alias("direct_revenue"),
    )


def abandoned_carts(features: DataFrame) -> DataFrame:
    """Per user and product, the carts that no purchase followed, and the last one's price."""
    last_purchase = F.max(event_time_if(PURCHASE)).alias("last_purchase")
    carts = _with_milestone(features, CART, ["price"], PURCHASE, last_purchase)
    left = isnull("last_purchase") | (col("last_purchase") < col("event_time"))
    return (
        carts.where(left)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            count("*").alias("carts"),
            F.min("event_time").alias("first_cart_time"),
            F.max("event_time").alias("last_cart_time"),
            F.max(struct("event_time", "price"))["price"].alias("price"),
        )
    )


def time_to_purchase(features: DataFrame) -> DataFrame:
    """Per price band, the mean, median and 90th percentile of seconds from first view to purchase.

    The percentiles are exact. They are read off running counts of the distinct delays, because
    ``percentile`` would hold all delays of a band in the memory of one task.
    """
    first_view = F.min(event_time_if(VIEW)).alias("first_view")
    bought = _with_milestone(features, PURCHASE, ["price_category"], VIEW, first_view)
    seen = col("first_view")
    paid = col("event_time")
    delays = (
        bought.withColumn(
            "delay", when(seen <= paid, whole_seconds_between(seen, paid))
        )
        .groupBy("price_category", "delay")
        .agg(count("*").alias("purchases"), count("delay").alias("matched"))
    )

    def percentile(pct: int) -> Column:
        reached = 100 * col("running_matched") >= pct * col("all_matched")
        return F.min(when(reached, col("delay")))

    seconds = F.sum(col("delay").cast("double") * col("matched"))
    return (
        running_totals(delays, ["delay"], ["matched"], within=["price_category"])
        .groupBy("price_category")
        .agg(
            *sum_columns("purchases", "matched"),
            try_divide(seconds, F.sum("matched")).alias("avg_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def _filter_dated_events(features: DataFrame, *event_types: str) -> DataFrame:
    return filter_dated(features).where(col("event_type").isin(*event_types))


def _materialise_events(features: DataFrame, kind: str, *columns: str) -> DataFrame:
    """The carts or purchases, a small part of the log, set aside so that it is scanned once."""
    return materialize(
        _filter_dated_events(features, kind).select(
            *USER_PRODUCT_KEY, "event_time", *columns
        )
    )


def _with_milestone(
    features: DataFrame,
    kind: str,
    columns: Sequence[str],
    other: str,
    milestone: Column,
) -> DataFrame:
    """``columns`` of the rows of type ``kind``, with a ``milestone`` of their pair's ``other``."""
    pairs = _filter_dated_events(features, kind, other).groupBy(*USER_PRODUCT_KEY)
    summary = pairs.agg(milestone, count_events(kind).alias("pair_rows"))
    return join_summary(
        _materialise_events(features, kind, *columns),
        summary,
        USER_PRODUCT_KEY,
        "pair_rows",
    )
