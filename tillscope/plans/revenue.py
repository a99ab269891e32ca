"""Revenue by brand, product and price band."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import audits, pricing, revenue
from tillscope.plans.inputs import (
    DATED_HISTORY_SQL,
    HISTORY_SQL,
    PURCHASES_SQL,
    REVENUE_SQL,
    history,
)
from tillscope.sources.tables import read_table

RANKED_BRANDS_SQL = f"""(
    SELECT *, row_number() OVER (ORDER BY revenue DESC, brand) AS position
    FROM (
        SELECT brand, {REVENUE_SQL}, count(*) AS num_sales, avg(price) AS avg_sale
        FROM {PURCHASES_SQL} GROUP BY brand))"""


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by revenue."""
    return revenue.top_brands(history(spark, data_dir))


TOP_BRANDS_SQL = f"""
SELECT brand, position::INT AS position, revenue, num_sales, avg_sale
FROM {RANKED_BRANDS_SQL} WHERE position <= 10"""


def top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand with the highest revenue."""
    return revenue.top_brands(history(spark, data_dir), k=1).drop("position")


TOP_BRAND_SQL = (
    f"SELECT * EXCLUDE (position) FROM {RANKED_BRANDS_SQL} WHERE position = 1"
)


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and rank of every brand."""
    return revenue.brand_revenue(history(spark, data_dir))


BRAND_REVENUE_SQL = f"SELECT brand, revenue, position FROM {RANKED_BRANDS_SQL}"


def revenue_by_price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by price band."""
    return revenue.revenue_by_price_category(history(spark, data_dir))


REVENUE_BY_PRICE_CATEGORY_SQL = f"""
SELECT price_category, {REVENUE_SQL} FROM {PURCHASES_SQL} GROUP BY price_category"""


def top_products_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three products by revenue, with their share of brand revenue."""
    return revenue.top_products_per_brand(history(spark, data_dir))


TOP_PRODUCTS_PER_BRAND_SQL = f"""
SELECT brand, product_id,
    row_number() OVER (PARTITION BY brand ORDER BY revenue DESC, product_id)::INT AS position,
    revenue, num_sales, if(whole > 0, 100 * revenue / whole, NULL) AS brand_share_pct
FROM (
    SELECT brand, product_id, {REVENUE_SQL}, count(*) AS num_sales
    FROM {PURCHASES_SQL} GROUP BY brand, product_id)
JOIN (SELECT brand, revenue AS whole FROM {RANKED_BRANDS_SQL}) USING (brand)
QUALIFY position <= 3"""


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with running totals to show sales concentration."""
    return revenue.product_pareto(history(spark, data_dir))


PRODUCT_REVENUE_PARETO_SQL = f"""
SELECT product_id, revenue, row_number() OVER ranked AS position,
    round(sum(revenue) OVER ranked, 2) AS cumulative_revenue,
    if(round(sum(revenue) OVER (), 2) > 0,
       100 * sum(revenue) OVER ranked / sum(revenue) OVER (), NULL) AS cumulative_pct
FROM (SELECT product_id, {REVENUE_SQL} FROM {PURCHASES_SQL} GROUP BY product_id)
WINDOW ranked AS (ORDER BY revenue DESC, product_id)"""


def brand_revenue_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand revenue after backfilling null brands from other rows of the same product."""
    return revenue.backfilled_brand_revenue(read_table(spark, data_dir, "interactions"))


BRAND_REVENUE_BACKFILLED_SQL = """
WITH kept AS (
    FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL),
usual AS (
    SELECT product_id, first(brand ORDER BY n DESC, brand) AS usual_brand
    FROM (SELECT product_id, brand, count(*) AS n FROM kept WHERE brand IS NOT NULL GROUP BY ALL)
    GROUP BY product_id)
SELECT coalesce(kept.brand, usual_brand, 'unknown') AS brand,
    round(sum(if(price IS NULL OR isnan(price), 0, price)), 2) AS revenue,
    count(*) AS num_sales,
    count(usual_brand) FILTER (kept.brand IS NULL) AS recovered_sales
FROM kept LEFT JOIN usual USING (product_id)
WHERE event_type = 'purchase' GROUP BY 1"""


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product conversion rates in the weeks before and after a price change."""
    return pricing.price_change_response(history(spark, data_dir))


PRICE_CHANGE_RESPONSE_SQL = f"""
WITH weeks AS (
    SELECT product_id, week,
        first(price ORDER BY n DESC, price) FILTER (price > 0 AND isfinite(price)) AS listed,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM (
        SELECT *, date_trunc('week', event_date)::DATE AS week,
            count(*) OVER (PARTITION BY product_id, week, price) AS n
        FROM {DATED_HISTORY_SQL})
    GROUP BY 1, 2 HAVING listed IS NOT NULL)
SELECT
    CASE WHEN was.listed < 50 THEN 'budget'
         WHEN was.listed < 200 THEN 'mid-range' ELSE 'premium' END AS price_category,
    CASE WHEN round(now.listed / was.listed, 8) < 0.98 THEN 'cut'
         WHEN round(now.listed / was.listed, 8) > 1.02 THEN 'rise' ELSE 'steady' END AS price_move,
    count(*) AS product_weeks,
    sum(was.views)::BIGINT AS views_before, sum(was.purchases)::BIGINT AS purchases_before,
    100 * purchases_before / greatest(views_before, 1) AS view_to_purchase_before,
    sum(now.views)::BIGINT AS views_after, sum(now.purchases)::BIGINT AS purchases_after,
    100 * purchases_after / greatest(views_after, 1) AS view_to_purchase_after
FROM weeks was JOIN weeks now ON now.product_id = was.product_id AND now.week = was.week + 7
WHERE now.listed / was.listed BETWEEN 0.1 AND 10
GROUP BY 1, 2"""


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands that have multiple spellings, with their combined revenue."""
    return audits.brand_spellings(history(spark, data_dir))


BRAND_SPELLINGS_SQL = f"""
SELECT brand, first(brand) OVER (same ORDER BY total_events DESC, brand) AS usual_spelling,
    count(*) OVER same AS spellings, total_events, round(paid, 2) AS revenue,
    round(sum(paid) OVER same, 2) AS merged_revenue
FROM (
    SELECT brand, count(*) AS total_events, sum(if(event_type = 'purchase', price, 0)) AS paid
    FROM {HISTORY_SQL} GROUP BY brand)
WINDOW same AS (PARTITION BY lower(nfc_normalize(trim(brand, ' '))))
QUALIFY spellings > 1"""


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue from outlier prices, relative to each product's most frequent price."""
    return audits.price_audit(history(spark, data_dir))


PRICE_AUDIT_SQL = f"""
WITH products AS (
    SELECT product_id, first(price ORDER BY n DESC, price) AS usual
    FROM (SELECT product_id, price, count(*) AS n FROM {HISTORY_SQL} GROUP BY ALL)
    WHERE price > 0 AND isfinite(price) GROUP BY product_id)
SELECT
    CASE WHEN isinf(price) THEN 'infinite'
         WHEN price < 0 THEN 'negative' WHEN price = 0 THEN 'zero_or_missing'
         WHEN price > usual * 10 THEN 'too_high' WHEN price * 10 < usual THEN 'too_low'
         ELSE 'plausible' END AS finding,
    count(*) AS total_events, count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE_SQL},
    round(coalesce(sum(usual) FILTER (event_type = 'purchase'), 0), 2) AS usual_revenue
FROM {HISTORY_SQL} LEFT JOIN products USING (product_id) GROUP BY finding"""
