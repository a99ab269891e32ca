"""Clean raw interactions, derive features and report data quality metrics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillscope.functions.clock import weekend_flag
from tillscope.functions.events import is_event
from tillscope.functions.labels import day_part, price_band
from tillscope.functions.money import price_or_zero, to_cents, to_dollars
from tillscope.operators.copies import deduplicate_with_counts
from tillscope.rules import (
    DAY_PARTS,
    PRICE_BANDS,
    PURCHASE,
    UNKNOWN,
    DayParts,
    PriceBands,
)
from tillscope.schemas import INTERACTIONS

# Interactions with a null in any of these columns are unusable and get dropped.
REQUIRED_COLUMNS = ("user_id", "product_id", "event_type")


def is_complete() -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return reduce(and_, (isnotnull(name) for name in REQUIRED_COLUMNS))


def clean(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows and fill missing brand, category and price. Duplicates are kept."""
    filled_cols = {
        name: coalesce(name, lit(UNKNOWN)) for name in ("category_code", "brand")
    }
    return raw.where(is_complete()).withColumns(
        {**filled_cols, "price": price_or_zero(col("price"))}
    )


def enrich(
    cleaned_df: DataFrame,
    day_parts: DayParts = DAY_PARTS,
    price_bands: PriceBands = PRICE_BANDS,
) -> DataFrame:
    """Add hour, date, weekday, weekend flag, time of day and price band."""
    event_date = col("event_time").cast("date")
    hour = F.hour("event_time")
    weekday = dayofweek(event_date)
    return cleaned_df.withColumns(
        {
            "event_hour": hour,
            "event_date": event_date,
            "day_of_week": weekday,
            "is_weekend": weekend_flag(weekday),
            "time_segment": day_part(hour, day_parts),
            "price_category": price_band(col("price"), price_bands),
        }
    )


def prepare(raw: DataFrame) -> DataFrame:
    """Clean and enrich with the default rules. Works on batches and streams, without a shuffle."""
    return enrich(clean(raw))


def filter_dated(features: DataFrame) -> DataFrame:
    """Return rows with a non-null ``event_time``."""
    return features.where(isnotnull("event_time"))


def filter_purchases(features: DataFrame) -> DataFrame:
    """Return purchase events. Each row represents one unit sold."""
    return features.where(is_event(PURCHASE))


def exclude_purchases(features: DataFrame) -> DataFrame:
    """Return all non-purchase events."""
    return features.where(~is_event(PURCHASE))


def load_profile(raw: DataFrame) -> DataFrame:
    """Return one row with counts before and after cleaning, missing-value counts and date range."""
    return raw.agg(*profile_measures())


def profile_measures() -> list[Column]:
    """Return the aggregate expressions for :func:`load_profile`."""
    is_valid = is_complete()
    valid_row_date = when(is_valid, col("event_time").cast("date"))
    return [
        count("*").alias("initial_count"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in REQUIRED_COLUMNS),
        count_if(is_valid).alias("total_records"),
        count_if(is_valid & isnull("brand")).alias("filled_brand"),
        count_if(is_valid & isnull("category_code")).alias("filled_category"),
        count_if(is_valid & (isnull("price") | isnan("price"))).alias("filled_price"),
        count_if(is_valid & isnull("event_time")).alias("undated"),
        F.min(valid_row_date).alias("min_date"),
        F.max(valid_row_date).alias("max_date"),
    ]


def duplicate_row_stats(raw: DataFrame) -> DataFrame:
    """Compare row counts and price totals per event type, with and without exact duplicates."""
    deduplicated_df = deduplicate_with_counts(
        raw.where(is_complete()).select(*INTERACTIONS.names)
    )
    occurrences = col("count")
    price_cents = to_cents(price_or_zero(col("price")))
    return deduplicated_df.groupBy("event_type").agg(
        F.sum(occurrences).alias("n"),
        count("*").alias("distinct_rows"),
        F.sum(occurrences - 1).alias("surplus_rows"),
        to_dollars(F.sum(price_cents * occurrences)).alias("amount"),
        to_dollars(F.sum(price_cents)).alias("distinct_amount"),
    )
