"""Activity counts and conversion funnels based on aggregate event counts."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import confidence, funnels, trends
from tillscope.operators.tallies import pre_aggregate
from tillscope.plans.inputs import (
    BUYERS_SQL,
    CONVERSION_RATE_SQL,
    DATED_HISTORY_SQL,
    FUNNEL_COUNTS_SQL,
    FUNNEL_RATES_SQL,
    HISTORY_SQL,
    OBSERVED_PERIOD_SQL,
    REVENUE_SQL,
    VIEW_TO_PURCHASE_SQL,
    history,
)
from tillscope.plans.revenue import TOP_BRAND_SQL


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by event type."""
    return funnels.event_counts(history(spark, data_dir))


EVENT_COUNTS_SQL = f"SELECT event_type, count(*) AS n FROM {HISTORY_SQL} GROUP BY ALL"


def time_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by time-of-day segment and event type."""
    return funnels.event_counts(history(spark, data_dir), "time_segment")


TIME_EVENT_COUNTS_SQL = f"""
SELECT time_segment, event_type, count(*) AS n FROM {HISTORY_SQL} GROUP BY ALL"""


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product IDs in the interaction history."""
    return funnels.distinct_products(history(spark, data_dir))


UNIQUE_PRODUCTS_SQL = f"SELECT DISTINCT product_id FROM {HISTORY_SQL}"


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total events, distinct products, views, carts and purchases."""
    return funnels.activity_summary(history(spark, data_dir))


ACTIVITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT product_id) AS unique_products,
    count(*) FILTER (event_type = 'view') AS view_events,
    count(*) FILTER (event_type = 'cart') AS cart_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events
FROM {HISTORY_SQL}"""


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall funnel metrics, including the cart abandonment rate."""
    return funnels.funnel(history(spark, data_dir))


FUNNEL_METRICS_SQL = (
    f"SELECT {FUNNEL_COUNTS_SQL}, {FUNNEL_RATES_SQL} FROM {HISTORY_SQL}"
)


def time_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, carts, purchases and conversion rate per time-of-day segment."""
    return funnels.time_conversion(history(spark, data_dir))


TIME_CONVERSION_SQL = f"""
SELECT time_segment, views AS "view", carts AS cart, purchases AS purchase, {CONVERSION_RATE_SQL}
FROM (SELECT time_segment, {FUNNEL_COUNTS_SQL} FROM {HISTORY_SQL} GROUP BY time_segment)"""


def best_time_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day segment with the highest conversion rate."""
    return funnels.best_time_segment(history(spark, data_dir))


BEST_TIME_SEGMENT_SQL = f"""
SELECT time_segment, conversion_rate FROM ({TIME_CONVERSION_SQL})
ORDER BY conversion_rate DESC, time_segment LIMIT 1"""


def behavior_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel, best-converting time segment and top brand by revenue in one scan."""
    return funnels.behavior_report(pre_aggregate(history(spark, data_dir)))


BEHAVIOR_ANALYSIS_SQL = f"""
SELECT funnel.*, time_segment AS best_time_segment, conversion_rate AS best_conversion_rate,
    brand AS top_brand, revenue AS top_brand_revenue
FROM ({FUNNEL_METRICS_SQL}) funnel
LEFT JOIN ({BEST_TIME_SEGMENT_SQL}) ON true
LEFT JOIN ({TOP_BRAND_SQL}) ON true"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily funnel metrics, revenue and the rolling seven-day conversion rate."""
    return funnels.daily_funnel(history(spark, data_dir))


DAILY_FUNNEL_SQL = f"""
SELECT *, {FUNNEL_RATES_SQL},
    100 * sum(purchases) OVER week / greatest(sum(views) OVER week, 1) AS view_to_purchase_7d
FROM (
    SELECT event_date, {FUNNEL_COUNTS_SQL}, {REVENUE_SQL}
    FROM {DATED_HISTORY_SQL} GROUP BY event_date)
WINDOW week AS (ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def hour_weekday_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and conversion rate for every hour of the week."""
    return funnels.hour_weekday_conversion(history(spark, data_dir))


HOUR_WEEKDAY_CONVERSION_SQL = f"""
SELECT day_of_week, event_hour, {FUNNEL_COUNTS_SQL}, {CONVERSION_RATE_SQL}
FROM (SELECT (range // 24 + 1)::INT AS day_of_week, (range % 24)::INT AS event_hour FROM range(168))
LEFT JOIN {DATED_HISTORY_SQL} USING (day_of_week, event_hour)
GROUP BY day_of_week, event_hour"""


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics and the best-converting time-of-day segment per brand."""
    return funnels.brand_funnel(history(spark, data_dir))


BRAND_FUNNEL_SQL = f"""
SELECT * FROM (
    SELECT brand, {FUNNEL_COUNTS_SQL}, {BUYERS_SQL}, {FUNNEL_RATES_SQL}
    FROM {HISTORY_SQL} GROUP BY brand)
JOIN (
    SELECT brand,
        if(sum(purchases) > 0,
           first(time_segment ORDER BY purchases / (views + 1) DESC, time_segment),
           NULL) AS best_time_segment
    FROM (SELECT brand, time_segment, {FUNNEL_COUNTS_SQL} FROM {HISTORY_SQL} GROUP BY ALL)
    GROUP BY brand) USING (brand)"""


def category_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel metrics, buyers and revenue to every level of the category hierarchy."""
    return funnels.category_funnel(history(spark, data_dir))


CATEGORY_FUNNEL_ROLLUP_SQL = f"""
SELECT array_to_string(levels[1:depth], '.') AS category_path, depth::INT AS depth,
    {FUNNEL_COUNTS_SQL}, {BUYERS_SQL}, {REVENUE_SQL}, {VIEW_TO_PURCHASE_SQL}
FROM (
    SELECT *, unnest(generate_series(1, len(levels))) AS depth
    FROM (SELECT *, string_split(category_code, '.') AS levels FROM {HISTORY_SQL}))
GROUP BY 1, 2"""


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of conversion and user counts by time segment, day type and price category."""
    return funnels.conversion_cube(history(spark, data_dir))


CONVERSION_CUBE_SQL = f"""
SELECT coalesce(part, 'all') AS time_segment, coalesce(day, 'all') AS day_type,
    coalesce(band, 'all') AS price_category,
    {FUNNEL_COUNTS_SQL}, count(DISTINCT user_id) AS users, {CONVERSION_RATE_SQL}
FROM (
    SELECT user_id, event_type, time_segment AS part, price_category AS band,
        if(is_weekend = 1, 'weekend', 'weekday') AS day
    FROM {HISTORY_SQL})
GROUP BY CUBE (part, day, band) HAVING count(*) > 0"""


def time_conversion_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by time of day with 95% intervals, to see whether the best time is only luck."""
    return confidence.conversion_confidence(history(spark, data_dir), "time_segment")


TIME_CONVERSION_CONFIDENCE_SQL = f"""
WITH expected AS (
    SELECT *, views * sum(purchases) OVER whole / nullif(sum(views) OVER whole, 0) AS due
    FROM (SELECT time_segment, user_id, {FUNNEL_COUNTS_SQL} FROM {HISTORY_SQL} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY time_segment)),
rates AS (
    SELECT time_segment, count(*) AS users, sum(views)::BIGINT AS views,
        sum(purchases)::BIGINT AS purchases,
        100 * sum(purchases) / nullif(sum(views), 0) AS view_to_purchase,
        100 * sqrt(sum((purchases - due) ** 2) * users / nullif(users - 1, 0)) / sum(views)
            AS standard_error
    FROM expected GROUP BY time_segment)
SELECT * EXCLUDE margin, if(margin > view_to_purchase, 0, view_to_purchase - margin) AS low,
    view_to_purchase + margin AS high
FROM (SELECT *, 1.959963984540054 * standard_error AS margin FROM rates)"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in daily views, carts and purchases against a same-weekday baseline."""
    return trends.daily_anomalies(history(spark, data_dir))


DAILY_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT event_date, {FUNNEL_COUNTS_SQL}
    FROM (
        SELECT unnest(generate_series(since, till, INTERVAL 1 DAY))::DATE AS event_date
        FROM {OBSERVED_PERIOD_SQL})
    LEFT JOIN {HISTORY_SQL} USING (event_date) GROUP BY event_date),
counted AS (FROM days UNPIVOT (events FOR metric IN (views, carts, purchases))),
compared AS (
    SELECT *, (
        SELECT if(count(*) >= 3, median(events), NULL) FROM counted earlier
        WHERE earlier.metric = own.metric
            AND own.event_date - earlier.event_date IN (7, 14, 21, 28, 35)) AS usual
    FROM counted own)
SELECT *,
    CASE WHEN usual IS NULL THEN 'too_early'
         WHEN abs(events - usual) <= 4 * sqrt(greatest(usual, 1)) THEN 'normal'
         WHEN events > 1.5 * usual THEN 'spike'
         WHEN 1.5 * events >= usual THEN 'normal'
         WHEN event_date < max(event_date) OVER () THEN 'drop' ELSE 'unfinished' END AS verdict
FROM compared"""
