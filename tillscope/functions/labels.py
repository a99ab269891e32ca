"""Build labelling expressions from the business rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillscope.rules import (
    DAY_PARTS,
    PRICE_BANDS,
    SEGMENTATION,
    DayParts,
    PriceBands,
    SegmentRule,
    Segmentation,
)


def first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first true condition, or ``default``. Null counts as false."""
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(default)
    )


def index_of(label: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``names``, or null if it is not found."""
    return coalesce(*(when(label == name, index) for index, name in enumerate(names)))


def day_part(hour: Column, parts: DayParts = DAY_PARTS) -> Column:
    """Return the time-of-day label for ``hour``."""
    cases = (
        (hour.between(start_hour, end_hour), name)
        for name, start_hour, end_hour in parts.spans
    )
    return first_match(cases, parts.rest)


def price_band(price: Column, bands: PriceBands = PRICE_BANDS) -> Column:
    """Return the price band label for ``price``."""
    return first_match(
        ((price < upper_bound, name) for name, upper_bound in bands.limits), bands.rest
    )


def customer_segment(
    recency: Column,
    frequency: Column,
    monetary: Column,
    rules: Segmentation = SEGMENTATION,
) -> Column:
    """Return a buyer's RFM segment. Buyers with null recency get the default segment."""

    def matches_segment(segment: SegmentRule) -> Column:
        condition = recency <= segment.max_recency
        if segment.min_frequency is not None:
            condition &= frequency >= segment.min_frequency
        if segment.min_monetary is not None:
            condition &= monetary >= segment.min_monetary
        return condition

    return first_match(
        ((matches_segment(segment), segment.name) for segment in rules.segments),
        rules.rest,
    )
