"""Additive measures shared by all descriptive reports.

They can be summed across tasks, batches and groupings. This allows partial aggregation before a
shuffle, even for hot keys, and lets several reports share one scan of the event log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillscope.functions.events import count_events, if_purchase, purchase_cents
from tillscope.functions.money import to_dollars
from tillscope.rules import CART, PURCHASE, VIEW
from tillscope.storage.scratch import materialize

FUNNEL_COUNTS = ("views", "carts", "purchases")
MEASURES = ("total_events", *FUNNEL_COUNTS, "revenue_cents")


def measure_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``MEASURES`` from events."""
    return [
        count("*").alias("total_events"),
        count_events(VIEW).alias("views"),
        count_events(CART).alias("carts"),
        count_events(PURCHASE).alias("purchases"),
        coalesce(F.sum(purchase_cents()), lit(0.0)).alias("revenue_cents"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def revenue() -> Column:
    """Convert ``revenue_cents`` to a ``revenue`` column in dollars."""
    return to_dollars(col("revenue_cents")).alias("revenue")


def aggregate_measures(df: DataFrame, *by: str | Column) -> DataFrame:
    """Compute ``MEASURES`` per group, from events or by rolling up a finer-grained aggregate.

    Spark prunes any measures the caller does not use, along with their source columns.
    """
    is_aggregated = set(MEASURES) <= set(df.columns)
    return df.groupBy(*by).agg(
        *(sum_columns(*MEASURES) if is_aggregated else measure_aggregates())
    )


def pre_aggregate(features: DataFrame) -> DataFrame:
    """Scan the event log once and materialize a small aggregate that reports can read instead.

    Supports the overall funnel, the time-of-day reports and revenue by brand and price band.
    """
    purchased_brand = if_purchase("brand")
    return materialize(
        aggregate_measures(
            features, "event_type", "time_segment", "price_category", purchased_brand
        )
    )
