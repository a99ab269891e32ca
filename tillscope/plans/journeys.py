"""User journey and session queries based on event order."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import journeys, sessions
from tillscope.plans.inputs import (
    DATED_HISTORY_SQL,
    FUNNEL_COUNTS_SQL,
    REVENUE_SQL,
    history,
    time_segment_sql,
)

STEPS_SQL = f"""
WITH views AS (FROM {DATED_HISTORY_SQL} WHERE event_type = 'view'),
carts AS (FROM {DATED_HISTORY_SQL} WHERE event_type = 'cart'),
purchases AS (FROM {DATED_HISTORY_SQL} WHERE event_type = 'purchase')"""

SAME_PAIR_SQL = "other.user_id = this.user_id AND other.product_id = this.product_id"


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-product pairs that reach the view, cart and purchase stages in time order."""
    return journeys.ordered_funnel(history(spark, data_dir))


ORDERED_FUNNEL_SQL = f"""{STEPS_SQL},
carted AS (
    FROM carts this WHERE EXISTS (
        FROM views other WHERE {SAME_PAIR_SQL} AND other.event_time <= this.event_time)),
bought AS (
    FROM purchases this WHERE EXISTS (
        FROM carted other WHERE {SAME_PAIR_SQL} AND other.event_time <= this.event_time)),
reached AS (
    SELECT DISTINCT event_type AS stage, user_id, product_id
    FROM (FROM views UNION ALL FROM carted UNION ALL FROM bought))
SELECT stage, position, count(user_id) AS pairs, count(DISTINCT user_id) AS users,
    if(position > 1, 100 * pairs / greatest(lag(pairs) OVER (ORDER BY position), 1), NULL)
        AS pct_of_previous
FROM (VALUES ('view', 1), ('cart', 2), ('purchase', 3)) stages(stage, position)
LEFT JOIN reached USING (stage) GROUP BY stage, position"""


def direct_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases with no prior cart event per brand; they explain negative abandonment."""
    return journeys.direct_buys(history(spark, data_dir))


DIRECT_BUYS_SQL = f"""{STEPS_SQL}
SELECT brand, count(*) AS purchases, count(*) FILTER (direct) AS direct_purchases,
    100 * direct_purchases / count(*) AS direct_pct,
    round(coalesce(sum(price) FILTER (direct), 0), 2) AS direct_revenue
FROM (
    SELECT *, NOT EXISTS (
        FROM carts other WHERE {SAME_PAIR_SQL} AND other.event_time <= this.event_time) AS direct
    FROM purchases this)
GROUP BY brand"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each user added to the cart with no subsequent purchase."""
    return journeys.abandoned_carts(history(spark, data_dir))


ABANDONED_CARTS_SQL = f"""{STEPS_SQL}
SELECT user_id, product_id, count(*) AS carts, min(event_time) AS first_cart_time,
    max(event_time) AS last_cart_time, first(price ORDER BY event_time DESC, price DESC) AS price
FROM carts this
WHERE NOT EXISTS (
    FROM purchases other WHERE {SAME_PAIR_SQL} AND other.event_time >= this.event_time)
GROUP BY user_id, product_id"""


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time from first product view to purchase by price category."""
    return journeys.time_to_purchase(history(spark, data_dir))


TIME_TO_PURCHASE_SQL = f"""{STEPS_SQL}
SELECT price_category, count(*) AS purchases, count(delay) AS matched, avg(delay) AS avg_seconds,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_seconds
FROM (
    SELECT price_category,
        if(first_view <= event_time, (epoch_us(event_time) - epoch_us(first_view)) // 1000000, NULL)
            AS delay
    FROM purchases
    LEFT JOIN (SELECT user_id, product_id, min(event_time) AS first_view FROM views GROUP BY ALL)
        USING (user_id, product_id))
GROUP BY price_category"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and compute funnel counts and revenue per session."""
    return sessions.user_sessions(history(spark, data_dir))


def sessions_sql(dated_relation: str) -> str:
    """Build SQL that sessionizes the timestamped events in ``dated_relation``."""
    return f"""
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS total_events, {FUNNEL_COUNTS_SQL}, {REVENUE_SQL}
FROM (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM (
        SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous
        FROM {dated_relation}))
GROUP BY user_id, visit"""


USER_SESSIONS_SQL = sessions_sql(DATED_HISTORY_SQL)


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounces, conversion and revenue per session, by time segment of session start."""
    return sessions.visit_conversion(user_sessions(spark, data_dir))


VISIT_CONVERSION_SQL = f"""
SELECT {time_segment_sql("session_start")}, count(*) AS visits,
    count(*) FILTER (total_events = 1) AS bounces, count(*) FILTER (carts > 0) AS cart_visits,
    count(*) FILTER (purchases > 0) AS buying_visits, 100 * buying_visits / visits AS buying_pct,
    avg((epoch_us(session_end) - epoch_us(session_start)) // 1000000) AS avg_seconds,
    avg(revenue) AS revenue_per_visit
FROM ({USER_SESSIONS_SQL}) GROUP BY time_segment"""
