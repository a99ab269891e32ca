"""Streaming outcomes of add-to-cart events: purchased within 24 hours, or abandoned."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    date_sub,
    desc,
    desc_nulls_first,
    explode,
    lit,
    sequence,
    when,
    window,
)

from tillscope.functions.events import is_event, event_time_if
from tillscope.operators.cleaning import filter_dated
from tillscope.rules import CART, PURCHASE
from tillscope.schemas import USER_PRODUCT_KEY
from tillscope.storage.scratch import Checkpoints
from tillscope.storage.store import Store, Table
from tillscope.streaming.live import LiveTable

# Cart and purchase events seen so far. They can arrive out of order, so both types are stored.
CART_EVENTS = Table(
    "steps",
    "user_id bigint, product_id bigint, event_type string, event_time timestamp_ntz, "
    "event_date date",
    filed_by="event_date",
)

OUTCOMES = Table(
    "outcomes",
    "user_id bigint, product_id bigint, cart_time timestamp_ntz, purchase_time timestamp_ntz, "
    "outcome string, cart_date date",
    key=(*USER_PRODUCT_KEY, "cart_date", "cart_time"),
    filed_by="cart_date",
)

# Outcomes are recomputed for every value of this key that receives a new event.
_CART_DAY_KEY = [*USER_PRODUCT_KEY, "cart_date"]

# Events are sorted within time buckets of this length, which spreads even a skewed user-product key
# across many tasks. The two days relevant to a cart contain at most 17,280 buckets.
_TIME_BUCKET_DURATION = "10 seconds"


class LiveCartOutcomes(LiveTable):
    """Matches each cart to the user's first purchase of that product within 24 hours, if any.

    A stream-stream join would pair every cart with every such purchase and, without a watermark,
    could never emit an unmatched cart. Instead, each batch recomputes only the affected dates.
    """

    def _transform(self, features: DataFrame) -> DataFrame:
        events = filter_dated(features).where(is_event(CART) | is_event(PURCHASE))
        return events.select(
            *USER_PRODUCT_KEY, "event_type", "event_time", "event_date"
        )

    def _apply(self, store: Store, batch: DataFrame) -> None:
        with Checkpoints() as checkpoints:
            deduped = checkpoints.keep(batch.distinct())
            day = col("event_date")
            days = deduped.select(explode(sequence(date_sub(day, 1), date_add(day, 1))))
            existing = store.read(
                CART_EVENTS, days, keys=deduped.select(*USER_PRODUCT_KEY)
            )
            store.add(
                CART_EVENTS,
                deduped.join(existing, CART_EVENTS.column_names, "left_anti"),
            )
            store.add(
                OUTCOMES, resolve_cart_outcomes(store.last_write(CART_EVENTS), existing)
            )

    def _present(self, store: Store) -> DataFrame:
        return store.read(OUTCOMES).drop("cart_date")


def _assign_cart_dates(steps: DataFrame) -> DataFrame:
    """Add ``cart_date``: a cart's own date, or one row for each cart date a purchase can match."""
    day = col("event_date")
    days = when(is_event(CART), array(day)).otherwise(array(day, date_sub(day, 1)))
    return steps.withColumn("cart_date", explode(days))


def resolve_cart_outcomes(
    new_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Compute cart outcomes for each user, product and date affected by ``new_events``.

    The input events must already be deduplicated.
    """
    bucket_key = [*_CART_DAY_KEY, "slot"]
    events = (
        new_events.withColumn("is_new", lit(True))
        .unionByName(existing_events, allowMissingColumns=True)
        .transform(_assign_cart_dates)
        .withColumn("slot", window("event_time", _TIME_BUCKET_DURATION)["start"])
    )
    # The default window frame includes all preceding rows in sort order and ties on event time.
    lookahead_window = Window.partitionBy(*bucket_key).orderBy(
        desc_nulls_first("event_time")
    )
    next_purchase = col("next_purchase")
    is_converted = next_purchase <= col("event_time") + timedelta(days=1)
    return (
        events.unionByName(_next_purchase_per_bucket(events), allowMissingColumns=True)
        .withColumn(
            "next_purchase", F.min(event_time_if(PURCHASE)).over(lookahead_window)
        )
        .withColumn("is_touched", bool_or("is_new").over(lookahead_window))
        .where(is_event(CART) & col("is_touched"))
        .select(
            *_CART_DAY_KEY,
            col("event_time").alias("cart_time"),
            when(is_converted, next_purchase).alias("purchase_time"),
            when(is_converted, "bought").otherwise("abandoned").alias("outcome"),
        )
    )


def _next_purchase_per_bucket(steps: DataFrame) -> DataFrame:
    """Return one synthetic event per time bucket with the first purchase in any later bucket.

    The event is flagged as new if any event for the same user, product and cart date is new.
    """
    day_window = Window.partitionBy(*_CART_DAY_KEY)
    later_buckets = day_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = steps.groupBy(*_CART_DAY_KEY, "slot").agg(
        F.min(event_time_if(PURCHASE)).alias("first_purchase"),
        bool_or("is_new").alias("is_new"),
    )
    return buckets.select(
        *_CART_DAY_KEY,
        "slot",
        lit(PURCHASE).alias("event_type"),
        F.min("first_purchase").over(later_buckets).alias("event_time"),
        bool_or("is_new").over(day_window).alias("is_new"),
    )
