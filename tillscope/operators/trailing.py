"""Trailing date windows over daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, explode, lit, sequence


def explode_trailing_days(daily_df: DataFrame, days: int) -> DataFrame:
    """Replicate each daily row for every ``event_date`` whose trailing ``days`` days include it.

    ``age`` is the number of days since the row's original date. Grouping by ``event_date`` then
    aggregates the windows in parallel, whereas a range window would process all dates in one task.
    """
    exploded = daily_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return exploded.withColumn("event_date", date_add("event_date", "age"))
