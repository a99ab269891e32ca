"""Conversion funnels from event counts: overall and by time, brand, category and price band."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from tillscope.functions.events import count_events, if_purchase, is_event
from tillscope.functions.labels import index_of
from tillscope.functions.rates import (
    conversion_rate,
    funnel_rates,
    percent,
    view_to_purchase,
)
from tillscope.operators.cleaning import filter_dated
from tillscope.operators.joins import attach_row
from tillscope.operators.revenue import top_brands
from tillscope.operators.tallies import (
    FUNNEL_COUNTS,
    revenue,
    sum_columns,
    aggregate_measures,
)
from tillscope.operators.trailing import explode_trailing_days
from tillscope.rules import DAY_PARTS, FUNNEL_EVENTS, PRICE_BANDS, DayParts, PriceBands
from tillscope.sources.literals import literal_array

# Label for a rolled-up dimension in subtotal rows.
ALL = "all"


def event_counts(features: DataFrame, *by: str) -> DataFrame:
    """Count rows for each event type present, overall or per group."""
    return features.groupBy(*by, "event_type").agg(count("*").alias("n"))


def distinct_products(features: DataFrame) -> DataFrame:
    """Return the distinct product IDs that appear in any event."""
    return features.select("product_id").distinct()


def activity_summary(features: DataFrame) -> DataFrame:
    """Return a single row with exact counts of all events, distinct products and funnel events."""
    return features.agg(
        count("*").alias("total_events"),
        count_distinct("product_id").alias("unique_products"),
        *(count_events(stage).alias(f"{stage}_events") for stage in FUNNEL_EVENTS),
    )


def funnel(features: DataFrame, *by: str) -> DataFrame:
    """Compute view, cart and purchase counts and conversion rates, overall or per group."""
    return aggregate_measures(features, *by).select(
        *by, *FUNNEL_COUNTS, *funnel_rates()
    )


def time_conversion(features: DataFrame) -> DataFrame:
    """Return one row per time segment with a column per funnel event and the conversion rate."""
    columns = (
        col(name).alias(stage) for name, stage in zip(FUNNEL_COUNTS, FUNNEL_EVENTS)
    )
    return aggregate_measures(features, "time_segment").select(
        "time_segment", *columns, conversion_rate()
    )


def best_time_segment(features: DataFrame) -> DataFrame:
    """Return the time segment with the highest conversion rate, breaking ties alphabetically."""
    rates = time_conversion(features).select("time_segment", "conversion_rate")
    return rates.orderBy(desc("conversion_rate"), "time_segment").limit(1)


def behavior_report(features: DataFrame) -> DataFrame:
    """Return a single row with the funnel, best-converting time segment and top brand by revenue.

    The input is scanned three times, so pass the output of
    :func:`tillscope.operators.tallies.pre_aggregate`.
    """
    best_time = best_time_segment(features).toDF(
        "best_time_segment", "best_conversion_rate"
    )
    top_brand = top_brands(features, k=1).select(
        col("brand").alias("top_brand"), col("revenue").alias("top_brand_revenue")
    )
    return (
        funnel(features)
        .transform(attach_row, best_time)
        .transform(attach_row, top_brand)
    )


def daily_funnel(features: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute the daily funnel and revenue, with rolling conversion over trailing calendar days."""
    exploded = explode_trailing_days(
        aggregate_measures(filter_dated(features), "event_date"), trailing_days
    )
    is_same_day = col("age") == 0
    daily_totals = exploded.groupBy("event_date").agg(
        *(
            F.max(when(is_same_day, col(c))).alias(c)
            for c in (*FUNNEL_COUNTS, "revenue_cents")
        ),
        percent(F.sum("purchases"), F.sum("views")).alias("trailing_rate"),
        bool_or(is_same_day).alias("has_rows"),
    )
    return daily_totals.where("has_rows").select(
        "event_date",
        *FUNNEL_COUNTS,
        revenue(),
        *funnel_rates(),
        col("trailing_rate").alias(f"view_to_purchase_{trailing_days}d"),
    )


def hour_weekday_conversion(features: DataFrame) -> DataFrame:
    """Compute traffic and conversion for all 168 hours of the week, even those with no events."""
    keys = ("day_of_week", "event_hour")
    grid = features.sparkSession.range(0, 7 * 24, 1, 1).select(
        (col("id") / 24 + 1).cast("int").alias("day_of_week"),
        (col("id") % 24).cast("int").alias("event_hour"),
    )
    padded = aggregate_measures(filter_dated(features), *keys).unionByName(
        grid, allowMissingColumns=True
    )
    return aggregate_measures(padded, *keys).select(
        *keys, *FUNNEL_COUNTS, conversion_rate()
    )


def brand_funnel(features: DataFrame) -> DataFrame:
    """Compute the funnel, distinct buyer count and best-converting time segment per brand."""
    time_keys = ["brand", "time_segment"]
    buyer_keys = ["brand", "user_id"]
    subtotals = (
        aggregate_measures(features, *time_keys, if_purchase("user_id"))
        .groupingSets([time_keys, buyer_keys], *time_keys, "user_id")
        .agg(*sum_columns(*FUNNEL_COUNTS))
    )
    is_time_subtotal = isnotnull("time_segment")
    sort_key = struct(-conversion_rate(), "time_segment")
    brands = subtotals.groupBy("brand").agg(
        *(
            F.sum(when(is_time_subtotal, col(name))).alias(name)
            for name in FUNNEL_COUNTS
        ),
        count("user_id").alias("buyers"),
        F.min(when(is_time_subtotal & (col("purchases") > 0), sort_key)).alias("best"),
    )
    best_time = col("best.time_segment").alias("best_time_segment")
    return brands.select("brand", *FUNNEL_COUNTS, "buyers", *funnel_rates(), best_time)


def category_funnel(features: DataFrame) -> DataFrame:
    """Compute the funnel, distinct buyers and revenue at every level of the category hierarchy.

    Rows are pre-aggregated by their dot-separated category code, so only the aggregates are
    exploded to the ancestor categories.
    """
    depths = sequence(lit(1), size(split("category_code", r"\.")))
    path = expr("substring_index(category_code, '.', depth)").alias("category_path")
    return (
        aggregate_measures(features, "category_code", if_purchase("user_id"))
        .withColumn("depth", explode(depths))
        .groupBy(path, "depth")
        .agg(
            *sum_columns(*FUNNEL_COUNTS, "revenue_cents"),
            count_distinct("user_id").alias("buyers"),
        )
        .select(
            "category_path",
            "depth",
            *FUNNEL_COUNTS,
            "buyers",
            revenue(),
            view_to_purchase(),
        )
    )


def conversion_cube(
    features: DataFrame,
    day_parts: DayParts = DAY_PARTS,
    price_bands: PriceBands = PRICE_BANDS,
) -> DataFrame:
    """Build a cube of conversion and exact distinct users by time segment, day type and price band.

    Pass the same rules that were used to enrich ``features``. A distinct count under ``cube`` would
    shuffle each user once per cell. Instead, each base cell is assigned a bit, and one scan yields
    both the funnel counts per bit and a bitmask per user. Each cube cell, including subtotals, then
    sums the funnel counts and users whose bitmasks overlap its own.
    """
    labels = {
        "time_segment": day_parts.names,
        "day_type": ("weekday", "weekend"),
        "price_category": price_bands.names,
    }
    bit_index = lit(0)
    for dimension, names in labels.items():
        bit_index = bit_index * len(names) + index_of(col(dimension), names)

    day_type = when(col("is_weekend") == 1, "weekend").otherwise("weekday")
    mask_counts = (
        features.withColumn("day_type", day_type)
        .withColumn("bit", call_function("shiftleft", lit(1).cast("bigint"), bit_index))
        .groupingSets(
            [["user_id"], ["bit", "event_type"]], "user_id", "bit", "event_type"
        )
        .agg(bit_or("bit").alias("mask"), count("*").alias("events"))
        .groupBy("mask")
        .agg(
            count("user_id").alias("users"),
            *(
                F.sum(when(is_event(stage), col("events"))).alias(name)
                for stage, name in zip(FUNNEL_EVENTS, FUNNEL_COUNTS)
            ),
        )
    )
    return (
        mask_counts.select("*", inline(_cube_cells(labels)))
        .where(col("mask").bitwiseAND(col("cell_mask")) != 0)
        .groupBy(*labels)
        .agg(*sum_columns(*FUNNEL_COUNTS, "users"))
        .select("*", conversion_rate())
    )


def _cube_cells(labels: dict[str, tuple[str, ...]]) -> Column:
    """Build an array of all cube cells, each with a ``cell_mask`` of the base cells it covers."""
    base_cells = list(product(*labels.values()))
    if len(base_cells) >= 64:
        raise ValueError(
            f"{len(base_cells)} combinations of labels do not fit a 64-bit mask"
        )
    masks: dict[tuple[str, ...], int] = defaultdict(int)
    for bit_index, names in enumerate(base_cells):
        for cell in product(*((name, ALL) for name in names)):
            masks[cell] |= 1 << bit_index
    schema = ", ".join(
        [*(f"{dimension} string" for dimension in labels), "cell_mask bigint"]
    )
    return literal_array(((*cell, mask) for cell, mask in masks.items()), schema)
