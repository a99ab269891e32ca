"""Dashboard panel data. All panels share one schema, so they can be unioned into a single table.

``position`` orders the labels within a panel. ``pct`` is populated only for panels displayed as
shares. The unpartitioned windows here run over only the few rows of a single panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillscope.functions.labels import index_of
from tillscope.functions.rates import ratio_or_zero
from tillscope.operators.funnels import time_conversion
from tillscope.operators.revenue import revenue_by_price_category, top_brands
from tillscope.operators.tallies import FUNNEL_COUNTS, aggregate_measures
from tillscope.rules import DAY_PARTS, FUNNEL_EVENTS, PRICE_BANDS, DayParts, PriceBands

# Display labels for the funnel stages.
FUNNEL_LABELS = ("Views", "Cart", "Purchases")

MODEL_METRICS = ("auc", "accuracy", "precision", "recall", "f1")

PANEL_COLUMNS = "panel string, label string, position int, value double, pct double"


def descriptive_panels(features: DataFrame, segment_stats: DataFrame) -> DataFrame:
    """Build and union the six descriptive panels for the event log.

    Five of them read ``features``, so pass the output of
    :func:`tillscope.operators.tallies.pre_aggregate` to avoid repeated scans.
    """
    panels = [
        funnel_panel(features),
        event_distribution_panel(features),
        top_brands_panel(features),
        segments_panel(segment_stats),
        time_conversion_panel(features),
        price_categories_panel(features),
    ]
    return reduce(DataFrame.unionByName, panels)


def funnel_panel(features: DataFrame) -> DataFrame:
    """Return the event count for each funnel stage."""
    return _build_panel(
        "funnel", _unpivot(aggregate_measures(features), FUNNEL_COUNTS, FUNNEL_LABELS)
    )


def event_distribution_panel(features: DataFrame) -> DataFrame:
    """Return each funnel event type's count and share of all funnel events."""
    counts = _unpivot(aggregate_measures(features), FUNNEL_COUNTS, FUNNEL_EVENTS)
    return _build_panel("event_distribution", counts, shares=True)


def top_brands_panel(features: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` brands by revenue."""
    return _build_panel(
        "top_brands", top_brands(features, k), label="brand", value="revenue"
    )


def segments_panel(segment_stats: DataFrame) -> DataFrame:
    """Return each segment's customer count and share, ranked by descending average spend."""
    ranked = _with_position(segment_stats, desc("avg_spend"), asc("segment"))
    return _build_panel(
        "segments", ranked, label="segment", value="customers", shares=True
    )


def time_conversion_panel(
    features: DataFrame, day_parts: DayParts = DAY_PARTS
) -> DataFrame:
    """Return the conversion rate for each time segment, or 0 if it has no traffic."""

    def segment_rate(segment: str) -> Column:
        rate = F.max(when(col("time_segment") == segment, col("conversion_rate")))
        return coalesce(rate, lit(0.0)).alias(segment)

    rates = time_conversion(features).agg(*map(segment_rate, day_parts.names))
    return _build_panel(
        "time_conversion", _unpivot(rates, day_parts.names, day_parts.names)
    )


def price_categories_panel(
    features: DataFrame, bands: PriceBands = PRICE_BANDS
) -> DataFrame:
    """Return the revenue of each price band with sales, cheapest band first."""
    band_index = index_of(col("price_category"), bands.names)
    ranked = _with_position(revenue_by_price_category(features), band_index)
    return _build_panel(
        "price_categories", ranked, label="price_category", value="revenue"
    )


def importance_panel(importances: DataFrame, k: int = 6) -> DataFrame:
    """Return the purchase model's ``k`` most important features."""
    top_features = importances.where(col("position") <= k)
    return _build_panel(
        "feature_importance", top_features, label="feature", value="importance"
    )


def model_panel(
    evaluation: DataFrame, metrics: Sequence[str] = MODEL_METRICS
) -> DataFrame:
    """Unpivot ``metrics`` from the purchase model's single-row evaluation into a panel."""
    return _build_panel("model_metrics", _unpivot(evaluation, metrics, metrics))


def _unpivot(
    single_row_df: DataFrame, columns: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    entries = (
        struct(
            lit(label).alias("label"),
            lit(position).alias("position"),
            col(column).cast("double").alias("value"),
        )
        for position, (column, label) in enumerate(
            zip(columns, labels, strict=True), start=1
        )
    )
    return single_row_df.select(inline(array(*entries)))


def _with_position(df: DataFrame, *order_by: Column) -> DataFrame:
    return df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def _build_panel(
    name: str,
    df: DataFrame,
    label: str = "label",
    value: str = "value",
    shares: bool = False,
) -> DataFrame:
    pct = lit(None).cast("double")
    if shares:
        pct = ratio_or_zero(100 * col(value), F.sum(value).over(Window.partitionBy()))
    return df.select(
        lit(name).alias("panel"),
        col(label).alias("label"),
        "position",
        col(value).cast("double").alias("value"),
        pct.alias("pct"),
    )
