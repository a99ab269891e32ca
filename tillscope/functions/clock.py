"""Date and time arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time zone,
which shifts them around daylight-saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_add, lit, trunc

# As numbered by Spark's dayofweek.
SUNDAY, SATURDAY = 1, 7


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or null."""
    return coalesce(day_of_week.isin(SUNDAY, SATURDAY).cast("int"), lit(0))


def week_start(day: Column) -> Column:
    """Return the first day of the Monday-to-Sunday week containing ``day``."""
    return trunc(day, "week")


def week_end(day: Column) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``day``."""
    return date_add(week_start(day), 6)


def whole_seconds_between(start_time: Column, end_time: Column) -> Column:
    """Return the number of whole seconds from ``start_time`` to ``end_time``."""
    return (end_time - start_time).cast("bigint")
