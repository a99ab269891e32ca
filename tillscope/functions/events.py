"""Predicates and aggregates on the ``event_type`` of an interaction."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from tillscope.functions.money import to_cents
from tillscope.rules import PURCHASE


def is_event(event_type: str) -> Column:
    """Return whether the row's event type exactly matches ``event_type``."""
    return col("event_type") == event_type


def count_events(event_type: str) -> Column:
    """Count the group's rows of the given event type, returning 0 if there are none."""
    return count_if(is_event(event_type))


def event_time_if(event_type: str) -> Column:
    """Return ``event_time`` for rows of the given event type, otherwise null."""
    return when(is_event(event_type), col("event_time"))


def if_purchase(column: str) -> Column:
    """Return ``column`` for purchases and null otherwise, so non-purchase rows group together."""
    return when(is_event(PURCHASE), col(column)).alias(column)


def purchase_cents() -> Column:
    """Return the price in cents for purchases, otherwise null."""
    return when(is_event(PURCHASE), to_cents(col("price")))
