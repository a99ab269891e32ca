"""Data quality metrics for monitoring nightly uploads before they are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, when

from tillscope.operators.cleaning import is_complete
from tillscope.rules import MAX_DELAY_DAYS
from tillscope.schemas import INTERACTIONS


def upload_quality(
    uploads: DataFrame, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Count total rows, rows dropped by cleaning and valid but suspect rows per raw upload.

    A valid row is ``undated`` if it has no timestamp, ``late`` if it arrived more than
    ``max_delay_days`` after its event date, and ``resent`` if an earlier upload contained an exact
    duplicate. Duplicates are pre-aggregated, so the window processes each distinct row only once
    per upload.
    """
    first_upload_date = F.min("upload_date").over(
        Window.partitionBy(*INTERACTIONS.names)
    )
    row_counts = uploads.groupBy("upload_date", *INTERACTIONS.names).count()
    is_valid = is_complete()
    delay = datediff("upload_date", col("event_time").cast("date"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        row_counts.withColumn("is_resent", first_upload_date < col("upload_date"))
        .groupBy("upload_date")
        .agg(
            F.sum("count").alias("delivered"),
            count_where(~is_valid).alias("dropped"),
            count_where(is_valid & isnull("event_time")).alias("undated"),
            count_where(is_valid & (delay > max_delay_days)).alias("late"),
            count_where(is_valid & col("is_resent")).alias("resent"),
        )
    )
