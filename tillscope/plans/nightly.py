"""Tables that are backfilled from the history and updated incrementally from nightly uploads."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tillscope.jobs.brand_table import BrandTable
from tillscope.jobs.customer_table import CustomerTable
from tillscope.jobs.feature_table import FeatureTable
from tillscope.jobs.maintained import MaintainedTable
from tillscope.jobs.user_table import UserTable
from tillscope.operators import deliveries
from tillscope.plans.customers import RFM_SEGMENTS_SQL, segments_sql
from tillscope.plans.inputs import COMBINED_SQL, REVENUE_SQL, uploads
from tillscope.plans.users import NINE_FEATURES_SQL, PURCHASE_LABEL_SQL
from tillscope.sources.replay import assign_chunk_number
from tillscope.sources.tables import read_table
from tillscope.storage.scratch import new_scratch_path

RUNS = 2

T = TypeVar("T", bound=MaintainedTable)


def _run_incremental_loads(kind: type[T], spark: SparkSession, data_dir: str) -> T:
    """Load the history, then run incremental loads, passing each all uploads delivered so far."""
    table = kind(spark, new_scratch_path(spark, kind.__name__))
    table.load_history(read_table(spark, data_dir, "interactions"))
    uploads_df = uploads(spark, data_dir)
    chunk_number = assign_chunk_number(uploads_df, unix_date("upload_date"), RUNS)
    for run_index in range(RUNS):
        table.apply_uploads(uploads_df.where(chunk_number <= run_index))
    return table


def upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, undated, late-arriving and redelivered rows per upload."""
    return deliveries.upload_quality(uploads(spark, data_dir))


UPLOAD_QUALITY_SQL = """
WITH sent AS (
    SELECT *, user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AS kept,
        rank() OVER (
            PARTITION BY event_time, event_type, product_id, category_code, brand, price, user_id
            ORDER BY upload_date) AS delivery
    FROM interaction_uploads)
SELECT upload_date, count(*) AS delivered, count(*) FILTER (NOT kept) AS dropped,
    count(*) FILTER (kept AND event_time IS NULL) AS undated,
    count(*) FILTER (kept AND upload_date - event_time::DATE > 3) AS late,
    count(*) FILTER (kept AND delivery > 1) AS resent
FROM sent GROUP BY upload_date"""


def feature_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to the feature table exactly once and return its daily summary."""
    return _run_incremental_loads(FeatureTable, spark, data_dir).daily_summary()


FEATURE_TABLE_APPEND_SQL = f"""
SELECT coalesce(event_date::VARCHAR, 'undated') AS event_day, count(*) AS total_events,
    count(upload_date) AS uploaded_events,
    count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE_SQL}
FROM {COMBINED_SQL} GROUP BY event_day"""


def user_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into the per-user feature table and return its rows."""
    return _run_incremental_loads(UserTable, spark, data_dir).read()


USER_FEATURES_UPSERT_SQL = f"""
SELECT user_id, {NINE_FEATURES_SQL}, {PURCHASE_LABEL_SQL}, max(upload_date) AS last_upload_date
FROM {COMBINED_SQL} GROUP BY user_id"""


def rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads and return each customer's current and previous RFM segment."""
    return _run_incremental_loads(CustomerTable, spark, data_dir).read()


RFM_REFRESH_SQL = f"""
SELECT * FROM ({segments_sql(COMBINED_SQL)})
LEFT JOIN (SELECT user_id, segment AS previous_segment FROM ({RFM_SEGMENTS_SQL})) USING (user_id)"""


def daily_brand_revenue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads into daily brand revenue and flag rows restated by late purchases."""
    return _run_incremental_loads(BrandTable, spark, data_dir).read()


DAILY_BRAND_REVENUE_MERGE_SQL = f"""
SELECT event_date, brand, count(*) AS num_sales, {REVENUE_SQL},
    round(sum(price) FILTER (upload_date IS NULL), 2) AS previous_revenue,
    CASE count(upload_date) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'new' ELSE 'restated' END
        AS status
FROM {COMBINED_SQL} WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY event_date, brand"""
