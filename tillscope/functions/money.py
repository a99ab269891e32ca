"""Monetary expressions. Amounts are summed in cents and converted to dollars as the last step.

A double represents integers exactly up to 2**53, so sums of whole cents are exact up to 90
trillion dollars and do not depend on task or batch order. Unlike a decimal, a double also
preserves the infinite prices and fractional cents that a raw log may contain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when


def to_cents(price: Column) -> Column:
    """Convert a price to cents. The result is integral unless the price has fractional cents."""
    cents = price * 100
    rounded_cents = rint(cents)
    return when(rounded_cents / 100 == price, rounded_cents).otherwise(cents)


def to_dollars(cents: Column) -> Column:
    """Convert cents to dollars, rounded to the nearest cent.

    Spark rounds doubles via a slow decimal string conversion, so whole cents skip rounding.
    """
    dollars = cents / 100
    return when(cents == rint(cents), dollars).otherwise(F.round(dollars, 2))


def mean_dollars(total_cents: Column, count: Column) -> Column:
    """Return the mean price in dollars from a total in cents, or null if ``count`` is 0."""
    return try_divide(total_cents, count * 100)


def price_or_zero(price: Column) -> Column:
    """Replace null and NaN prices with 0."""
    return coalesce(nanvl(price, lit(0.0)), lit(0.0))


def is_valid_price(price: Column) -> Column:
    """Return whether the price is positive and finite."""
    return (price > 0) & (price < float("inf"))
