"""Customer RFM scoring, segmentation and cohort queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import baskets, clusters
from tillscope.operators import cohorts, customers, loyalty, trends
from tillscope.plans.inputs import (
    DATED_HISTORY_SQL,
    HISTORY_SQL,
    OBSERVED_HISTORY_SQL,
    PURCHASES_SQL,
    REVENUE_SQL,
    history,
)
from tillscope.sources.adapters import purchases_from_orders
from tillscope.sources.tables import read_table

SEGMENT_SQL = """
    CASE WHEN recency <= 7 AND frequency >= 3 AND monetary >= 500 THEN 'VIP'
         WHEN recency <= 15 AND frequency >= 2 THEN 'Loyal'
         WHEN recency <= 30 THEN 'Active' ELSE 'At-Risk' END AS segment"""


def segments_sql(features: str) -> str:
    """Build SQL for the RFM metrics and segment of each buyer in the relation ``features``."""
    return f"""
SELECT user_id, (max(latest) - max(event_date))::INT AS recency, count(*) AS frequency,
    round(sum(price), 2) AS monetary, {SEGMENT_SQL}
FROM (SELECT *, max(event_date) OVER () AS latest FROM {features})
WHERE event_type = 'purchase' GROUP BY user_id"""


def _segment_stats_sql(segments_query: str) -> str:
    return f"""
SELECT segment, count(*) AS customers, avg(monetary) AS avg_spend,
    avg(frequency) AS avg_purchases, avg(recency) AS avg_recency
FROM ({segments_query}) GROUP BY segment"""


def max_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event date, which is the reference date for recency."""
    return customers.latest_date(history(spark, data_dir))


MAX_EVENT_DATE_SQL = f"SELECT max(event_date) AS max_date FROM {HISTORY_SQL}"


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency, monetary value (RFM) and segment."""
    return customers.rfm_segments(history(spark, data_dir))


RFM_SEGMENTS_SQL = segments_sql(HISTORY_SQL)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM metrics without assigning a segment."""
    return customers.rfm_scores(history(spark, data_dir))


RFM_SCORES_SQL = f"SELECT * EXCLUDE (segment) FROM ({RFM_SEGMENTS_SQL})"


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and average RFM metrics per segment."""
    return customers.segment_stats(rfm_segments(spark, data_dir))


CUSTOMER_SEGMENTATION_SQL = _segment_stats_sql(RFM_SEGMENTS_SQL)


def rfm_segments_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics and segments for customers in the orders table."""
    orders_df = read_table(spark, data_dir, "orders")
    column_mapping = {
        "customer": "o_custkey",
        "time": "o_orderdate",
        "amount": "o_totalprice",
    }
    return customers.rfm_segments(purchases_from_orders(orders_df, **column_mapping))


RFM_SEGMENTS_ORDERS_SQL = segments_sql("""(
    SELECT o_custkey AS user_id, 'purchase' AS event_type, o_orderdate::DATE AS event_date,
        if(o_totalprice IS NULL OR isnan(o_totalprice), 0, o_totalprice) AS price
    FROM orders WHERE o_custkey IS NOT NULL)""")


def segment_stats_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and average RFM metrics per segment for the orders table."""
    return customers.segment_stats(rfm_segments_orders(spark, data_dir))


SEGMENT_STATS_ORDERS_SQL = _segment_stats_sql(RFM_SEGMENTS_ORDERS_SQL)


def segment_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue for each customer segment."""
    return customers.segment_top_brands(history(spark, data_dir))


SEGMENT_TOP_BRANDS_SQL = f"""
SELECT segment, brand,
    row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, brand)::INT AS position,
    revenue, buyers
FROM (
    SELECT segment, brand, {REVENUE_SQL}, count(DISTINCT user_id) AS buyers
    FROM {PURCHASES_SQL} JOIN ({RFM_SEGMENTS_SQL}) USING (user_id) GROUP BY segment, brand)
QUALIFY position <= 10"""


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer quintile scores (1 to 5) for recency, frequency and monetary value."""
    return customers.rfm_quantile_scores(rfm_scores(spark, data_dir))


RFM_QUINTILES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC NULLS FIRST) - 1) // count(*) OVER ())::INT
        AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RFM_SCORES_SQL})"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive end-of-week snapshots."""
    return cohorts.segment_migration(history(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""
WITH snapshots AS (
    SELECT DISTINCT date_trunc('week', event_date)::DATE + 6 AS day FROM {DATED_HISTORY_SQL}),
standings AS (
    SELECT day, user_id, day - max(event_date) AS recency, count(*) AS frequency,
        round(sum(price), 2) AS monetary, {SEGMENT_SQL}
    FROM (FROM snapshots UNION SELECT day - 7 FROM snapshots)
    JOIN {PURCHASES_SQL} ON event_date <= day GROUP BY day, user_id)
SELECT now.day AS snapshot_date, coalesce(before.segment, 'none') AS from_segment,
    now.segment AS to_segment, count(*) AS customers
FROM standings now
LEFT JOIN standings before ON before.user_id = now.user_id AND before.day = now.day - 7
WHERE now.day IN (FROM snapshots) GROUP BY ALL"""


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by weekly buyer cohort and week offset."""
    return cohorts.cohort_retention(history(spark, data_dir))


BUYER_COHORT_RETENTION_SQL = f"""
WITH bought AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (
        SELECT *, date_trunc('week', event_date)::DATE AS week
        FROM {PURCHASES_SQL} WHERE event_time IS NOT NULL))
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS buyers, 100 * buyers / cohort_size AS retention_pct, {REVENUE_SQL}
FROM bought
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM bought GROUP BY ALL)
    USING (cohort_week)
GROUP BY 1, 2, 3"""


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest segments as of two weeks before the latest event date against later purchases."""
    return loyalty.segment_backtest(history(spark, data_dir))


SEGMENT_BACKTEST_SQL = f"""
WITH bought AS (
    FROM (SELECT *, max(event_date) OVER () - 14 AS cutoff_date FROM {HISTORY_SQL})
    WHERE event_type = 'purchase'),
standings AS (
    SELECT user_id, cutoff_date, cutoff_date - max(event_date) AS recency, count(*) AS frequency,
        round(sum(price), 2) AS monetary, {SEGMENT_SQL}
    FROM bought WHERE event_date <= cutoff_date GROUP BY user_id, cutoff_date),
later AS (
    SELECT user_id, sum(price) AS spent FROM bought WHERE event_date > cutoff_date GROUP BY user_id)
SELECT segment, cutoff_date, count(*) AS customers, count(spent) AS returned,
    100 * returned / customers AS returned_pct, round(sum(coalesce(spent, 0)), 2) AS revenue,
    avg(coalesce(spent, 0)) AS revenue_per_customer
FROM standings LEFT JOIN later USING (user_id) GROUP BY segment, cutoff_date"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since first purchase (Kaplan-Meier)."""
    return loyalty.repurchase_curve(history(spark, data_dir))


REPURCHASE_CURVE_SQL = f"""
WITH buyers AS (
    SELECT list_sort(list(DISTINCT event_date)) AS dates, till
    FROM {OBSERVED_HISTORY_SQL} WHERE event_type = 'purchase' GROUP BY user_id, till),
waits AS (
    SELECT coalesce(dates[2], till) - dates[1] AS wait, len(dates) > 1 AS is_back
    FROM buyers)
SELECT *, 100 - 100 * product(1 - returned / waiting) OVER (ORDER BY days) AS returned_pct
FROM (
    SELECT days::INT AS days, count(*) AS waiting,
        count(*) FILTER (is_back AND wait = days) AS returned
    FROM (SELECT DISTINCT wait AS days FROM waits) JOIN waits ON wait >= days GROUP BY days)"""


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's buyers who repurchased it on their next purchase in its department."""
    return loyalty.brand_loyalty(history(spark, data_dir))


BRAND_LOYALTY_SQL = f"""
WITH bought AS (
    SELECT DISTINCT user_id, split_part(category_code, '.', 1) AS department, brand, event_date
    FROM {OBSERVED_HISTORY_SQL}
    WHERE event_type = 'purchase' AND brand <> 'unknown' AND department <> 'unknown'),
followed AS (
    SELECT *, (
        SELECT min(event_date) FROM bought later
        WHERE later.user_id = own.user_id AND later.department = own.department
            AND later.event_date > own.first_day) AS back_on
    FROM (
        SELECT user_id, department, brand, min(event_date) AS first_day, list(event_date) AS dates
        FROM bought GROUP BY ALL) own)
SELECT department, brand, count(*) AS buyers, count(back_on) AS came_back,
    count(*) FILTER (list_contains(dates, back_on)) AS stayed,
    100 * stayed / nullif(came_back, 0) AS stayed_pct
FROM followed GROUP BY department, brand"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time, retained, returned and lapsed users per week."""
    return trends.growth_accounting(history(spark, data_dir))


GROWTH_ACCOUNTING_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week, since, till
    FROM {OBSERVED_HISTORY_SQL}),
present AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM visits),
awaited AS (SELECT * REPLACE (week + 7 AS week), true AS was_active FROM visits)
SELECT week, count(first_week) AS active,
    count(*) FILTER (week = first_week) AS first_time,
    count(first_week) FILTER (was_active) AS retained,
    count(*) FILTER (week > first_week AND was_active IS NULL) AS returned,
    count(*) FILTER (first_week IS NULL) AS lapsed,
    week >= since AND week + 6 <= till AS full_week
FROM present FULL JOIN awaited USING (user_id, week, since, till)
WHERE week <= till GROUP BY week, since, till"""


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four k-means clusters for comparison with the rule-based segments."""
    return clusters.rfm_clusters(rfm_segments(spark, data_dir))


def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from the brands each customer purchased."""
    return baskets.frequent_brand_sets(history(spark, data_dir))


FREQUENT_BRAND_SETS_SQL = f"""
WITH RECURSIVE bought AS (
    SELECT *, count(DISTINCT user_id) OVER () AS n
    FROM (SELECT DISTINCT user_id, brand FROM {PURCHASES_SQL} WHERE brand <> 'unknown')),
holders AS (
    SELECT user_id, [brand] AS brands, n FROM bought
    QUALIFY count(*) OVER (PARTITION BY brand) >= greatest(5, ceil(n / 500))
    UNION ALL
    SELECT user_id, list_append(brands, brand), n
    FROM holders JOIN bought USING (user_id, n) WHERE brand > brands[-1]
    QUALIFY count(*) OVER (PARTITION BY brands, brand) >= greatest(5, ceil(n / 500)))
SELECT brands, len(brands)::INT AS set_size, count(*) AS buyers, count(*) / n AS support
FROM holders GROUP BY brands, n"""
