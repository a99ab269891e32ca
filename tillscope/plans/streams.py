"""Live tables, populated by replaying a stored table through their streaming jobs."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.customers import RFM_SEGMENTS_SQL
from tillscope.plans.inputs import (
    CONVERSION_RATE_SQL,
    DATED_UPLOADS_SQL,
    FUNNEL_COUNTS_SQL,
    FUNNEL_RATES_SQL,
    REVENUE_SQL,
    UPLOADS_SQL,
    VIEW_TO_PURCHASE_SQL,
    archived_lines,
    history,
    uploads,
)
from tillscope.plans.journeys import sessions_sql
from tillscope.plans.loading import CSV_TO_FEATURE_TABLE_SQL
from tillscope.sources.replay import replay_by_day, replay_csv_exports
from tillscope.sources.tables import read_table
from tillscope.storage.scratch import new_scratch_path
from tillscope.streaming.brands import LiveTopBrands
from tillscope.streaming.carts import LiveCartOutcomes
from tillscope.streaming.customers import LiveSegments
from tillscope.streaming.funnels import LiveHourlyFunnel, LiveTimeConversion
from tillscope.streaming.ingest import LiveFeatures
from tillscope.streaming.intent import LiveIntent
from tillscope.streaming.live import LiveTable
from tillscope.streaming.sessions import LiveSessions


def _ingest_deliveries(table: LiveTable, deliveries: Iterable[DataFrame]) -> DataFrame:
    """Resume the job from its checkpoint after each delivery, as a scheduler would."""
    for stream in deliveries:
        table.catch_up(stream, state_stores=table.spark.sparkContext.defaultParallelism)
    return table.read()


def _upload_deliveries(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_by_day(uploads(spark, data_dir), "upload_date")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by incrementally ingesting the CSV exports."""
    table = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    return _ingest_deliveries(
        table, replay_csv_exports(archived_lines(spark, data_dir))
    )


STREAM_CSV_INGEST_SQL = CSV_TO_FEATURE_TABLE_SQL


def stream_time_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics from the upload stream, overall and by time of day."""
    table = LiveTimeConversion(spark, new_scratch_path(spark, "live-conversion"))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))


STREAM_TIME_CONVERSION_SQL = f"""
SELECT time_segment, {FUNNEL_COUNTS_SQL}, {FUNNEL_RATES_SQL}, {CONVERSION_RATE_SQL}
FROM (SELECT event_type, unnest([time_segment, 'all']) AS time_segment FROM {UPLOADS_SQL})
GROUP BY time_segment"""


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per hourly window, counting rows over three days late separately."""
    table = LiveHourlyFunnel(spark, new_scratch_path(spark, "live-hours"))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))


STREAM_HOURLY_FUNNEL_SQL = f"""
SELECT window_start, {FUNNEL_COUNTS_SQL}, {VIEW_TO_PURCHASE_SQL},
    count(*) FILTER (event_type IS NULL) AS late_rows
FROM (
    SELECT date_trunc('hour', event_time) AS window_start,
        if(upload_date - event_date > 3, NULL, event_type) AS event_type
    FROM {DATED_UPLOADS_SQL})
GROUP BY window_start"""


def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue for each 24-hour window, sliding by six hours."""
    table = LiveTopBrands(spark, new_scratch_path(spark, "live-brands"))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))


STREAM_TOP_BRANDS_SQL = f"""
SELECT window_start, brand,
    row_number() OVER (PARTITION BY window_start ORDER BY revenue DESC, brand)::INT AS position,
    revenue, num_sales
FROM (
    SELECT window_start, brand, {REVENUE_SQL}, count(*) AS num_sales
    FROM (
        SELECT *, event_date + to_hours(6 * (event_hour // 6 - unnest(range(4)))) AS window_start
        FROM {DATED_UPLOADS_SQL} WHERE event_type = 'purchase')
    GROUP BY window_start, brand)
QUALIFY position <= 10"""


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each buyer's RFM scores and segment while replaying the history."""
    table = LiveSegments(spark, new_scratch_path(spark, "live-segments"))
    return _ingest_deliveries(
        table, replay_by_day(read_table(spark, data_dir, "interactions"), "event_time")
    )


STREAM_RFM_SEGMENTS_SQL = RFM_SEGMENTS_SQL


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the upload stream, extending or merging sessions when late rows arrive."""
    table = LiveSessions(spark, new_scratch_path(spark, "live-sessions"))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))


STREAM_USER_SESSIONS_SQL = sessions_sql(DATED_UPLOADS_SQL)


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cart event in the upload stream as bought within 24 hours or abandoned."""
    table = LiveCartOutcomes(spark, new_scratch_path(spark, "live-carts"))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))


STREAM_CART_OUTCOMES_SQL = f"""
SELECT cart.user_id, cart.product_id, cart.event_time AS cart_time,
    min(bought.event_time) AS purchase_time,
    if(purchase_time IS NULL, 'abandoned', 'bought') AS outcome
FROM {DATED_UPLOADS_SQL} cart
LEFT JOIN {DATED_UPLOADS_SQL} bought
    ON bought.event_type = 'purchase'
    AND bought.user_id = cart.user_id AND bought.product_id = cart.product_id
    AND bought.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOURS
WHERE cart.event_type = 'cart' GROUP BY 1, 2, 3"""


def stream_intent_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each browsing user's live purchase intent with a model trained on the history."""
    table = LiveIntent(spark, new_scratch_path(spark, "live-intent"))
    table.fit_model(history(spark, data_dir))
    return _ingest_deliveries(table, _upload_deliveries(spark, data_dir))
