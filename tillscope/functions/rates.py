"""Ratio expressions that safely handle division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when


def percent(part: Column, count: Column) -> Column:
    """Return ``part`` as a percentage of ``count``, treating a count of 0 as 1."""
    return 100 * part / greatest(count, lit(1))


def percent_if_positive(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return when(total > 0, 100 * part / total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_score(precision: Column, recall: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if both are 0."""
    return ratio_or_zero(2 * precision * recall, precision + recall)


def view_to_purchase() -> Column:
    """Return purchases per 100 views from the ``views`` and ``purchases`` columns."""
    return percent(col("purchases"), col("views")).alias("view_to_purchase")


def funnel_rates() -> list[Column]:
    """Return the three funnel percentages from the ``views``, ``carts`` and ``purchases`` columns.

    The rates compare totals, so abandonment can be negative when purchases bypass the cart.
    """
    carts = col("carts")
    return [
        percent(carts, col("views")).alias("view_to_cart"),
        view_to_purchase(),
        percent(carts - col("purchases"), carts).alias("cart_abandonment"),
    ]


def conversion_rate() -> Column:
    """Return purchases per 100 views, adding one view to smooth low-traffic groups."""
    return (100 * col("purchases") / (col("views") + 1)).alias("conversion_rate")
