"""Shared query inputs and their corresponding SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.cleaning import prepare
from tillscope.sources.csv import unpack_archive
from tillscope.sources.tables import read_table
from tillscope.storage.scratch import new_scratch_path


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and enrich the interaction history."""
    return prepare(read_table(spark, data_dir, "interactions"))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw nightly uploads."""
    return read_table(spark, data_dir, "interaction_uploads")


def archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the archived CSV exports."""
    return read_table(spark, data_dir, "interaction_lines")


def csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports into a new directory of CSV files and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    unpack_archive(archived_lines(spark, data_dir), export_dir)
    return export_dir


def time_segment_sql(timestamp_col: str) -> str:
    """Build a SQL expression that maps ``timestamp_col`` to a time-of-day segment."""
    return f"""
    CASE WHEN hour({timestamp_col}) BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour({timestamp_col}) BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN hour({timestamp_col}) BETWEEN 18 AND 22 THEN 'evening'
         ELSE 'night' END AS time_segment"""


def features_sql(raw_relation: str) -> str:
    """Build a SQL subquery that cleans and enriches the rows of ``raw_relation``."""
    return f"""(
    SELECT *,
        hour(event_time)::INT AS event_hour,
        event_time::DATE AS event_date,
        (dayofweek(event_time) + 1)::INT AS day_of_week,
        CASE WHEN isodow(event_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
        {time_segment_sql("event_time")},
        CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'mid-range'
             ELSE 'premium' END AS price_category
    FROM (
        SELECT * REPLACE (
            coalesce(category_code, 'unknown') AS category_code,
            coalesce(brand, 'unknown') AS brand,
            CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS price)
        FROM {raw_relation}
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL))"""


HISTORY_SQL = features_sql("interactions")
UPLOADS_SQL = features_sql("interaction_uploads")
COMBINED_SQL = features_sql(
    "(FROM interactions UNION ALL BY NAME FROM interaction_uploads)"
)
DATED_HISTORY_SQL = f"(FROM {HISTORY_SQL} WHERE event_time IS NOT NULL)"
DATED_UPLOADS_SQL = f"(FROM {UPLOADS_SQL} WHERE event_time IS NOT NULL)"
PURCHASES_SQL = f"(FROM {HISTORY_SQL} WHERE event_type = 'purchase')"

# Start and end dates of the period with the most events, splitting periods at gaps over 90 days.
OBSERVED_PERIOD_SQL = f"""(
    WITH logged AS (
        SELECT event_date, count(*) AS n,
            event_date - lag(event_date) OVER (ORDER BY event_date) AS gap
        FROM {DATED_HISTORY_SQL} GROUP BY event_date)
    SELECT min(event_date) AS since, max(event_date) AS till
    FROM (SELECT *, count(*) FILTER (gap > 90) OVER (ORDER BY event_date) AS stretch FROM logged)
    GROUP BY stretch ORDER BY sum(n) DESC, since DESC LIMIT 1)"""
OBSERVED_HISTORY_SQL = f"""(
    FROM {HISTORY_SQL} JOIN {OBSERVED_PERIOD_SQL} ON event_date BETWEEN since AND till)"""

FUNNEL_COUNTS_SQL = """
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""
VIEW_TO_PURCHASE_SQL = "100 * purchases / greatest(views, 1) AS view_to_purchase"
FUNNEL_RATES_SQL = f"""
    100 * carts / greatest(views, 1) AS view_to_cart,
    {VIEW_TO_PURCHASE_SQL},
    100 * (carts - purchases) / greatest(carts, 1) AS cart_abandonment"""
CONVERSION_RATE_SQL = "100 * purchases / (views + 1) AS conversion_rate"
REVENUE_SQL = (
    "round(coalesce(sum(price) FILTER (event_type = 'purchase'), 0), 2) AS revenue"
)
BUYERS_SQL = "count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers"
