"""Tests that compare each approximate query with its exact result."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_matches_sql, fetch_duckdb_records
from tillscope.operators import sketches
from tillscope.plans import estimates
from tillscope.plans.inputs import DATED_HISTORY_SQL, HISTORY_SQL
from tillscope.plans.users import AUC_ROC_SQL


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_results(df, data_dir, sql, *key_columns):
    approx = {tuple(row[name] for name in key_columns): row for row in df.collect()}
    exact = {
        tuple(row[name] for name in key_columns): row
        for row in fetch_duckdb_records(data_dir, sql)
    }
    assert approx.keys() == exact.keys()
    return [(approx[key], exact[key]) for key in exact]


def assert_close(estimate, exact):
    assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_brand_reach(spark, data_dir):
    sql = f"""
        SELECT brand, count(*) AS n, count(DISTINCT user_id) AS users,
            count(DISTINCT product_id) AS products
        FROM {HISTORY_SQL} GROUP BY brand"""
    result = estimates.approx_brand_reach(spark, data_dir)
    for approx, exact in pair_with_exact_results(result, data_dir, sql, "brand"):
        assert approx.total_events == exact["n"]
        assert_close(approx.approx_users, exact["users"])
        assert_close(approx.approx_products, exact["products"])


def test_products_per_user(spark, data_dir):
    sql = f"""
        SELECT user_id, count(*) AS n, count(DISTINCT product_id) AS products
        FROM {HISTORY_SQL} GROUP BY user_id"""
    result = estimates.approx_user_unique_products(spark, data_dir)
    for approx, exact in pair_with_exact_results(result, data_dir, sql, "user_id"):
        assert approx.total_events == exact["n"]
        assert_close(approx.approx_unique_products, exact["products"])


def test_active_users(spark, data_dir):
    sql = f"SELECT event_date, list(user_id) AS users FROM {DATED_HISTORY_SQL} GROUP BY event_date"
    days = pair_with_exact_results(
        estimates.approx_active_users(spark, data_dir), data_dir, sql, "event_date"
    )
    for approx, exact in days:
        assert approx.total_events == len(exact["users"])
        for window_days in (1, 7, 30):
            window_rows = (
                d
                for _, d in days
                if 0 <= (approx.event_date - d["event_date"]).days < window_days
            )
            assert_close(
                approx[f"users_{window_days}d"],
                len(set().union(*(d["users"] for d in window_rows))),
            )


def test_price_quantiles(spark, data_dir):
    sql = f"""
        SELECT split_part(category_code, '.', 1) AS department, event_type,
            list(price ORDER BY price) AS prices
        FROM {HISTORY_SQL} WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY ALL"""
    result = estimates.approx_price_quantiles(spark, data_dir)
    for approx, exact in pair_with_exact_results(
        result, data_dir, sql, "department", "event_type"
    ):
        prices = exact["prices"]
        tolerance = 0.002 * approx.n + 1
        assert approx.n == len(prices)
        for pct in (25, 50, 75, 95):
            price = approx[f"p{pct}"]
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= pct / 100 * approx.n <= max_rank + tolerance
            )


def test_hot_products(spark, data_dir):
    sql = f"""
        SELECT product_id, count(*) AS approx_views, sum(count(*)) OVER () AS total_views
        FROM {HISTORY_SQL} WHERE event_type = 'view' GROUP BY product_id
        QUALIFY 200 * approx_views >= total_views"""
    assert_matches_sql(estimates.approx_hot_products(spark, data_dir), data_dir, sql)


def test_hot_product_at_threshold_is_detected_in_long_tail(spark):
    product_id = when(col("id") % 200 == 0, -1).otherwise(col("id")).alias("product_id")
    views_df = spark.range(0, 200_000, 1, 16).select(
        product_id, lit("view").alias("event_type")
    )
    assert sketches.hot_products(views_df).collect() == [(-1, 1000, 200_000)]


def test_auc_roc(spark, data_dir):
    result = estimates.approx_auc_roc(spark, data_dir)
    for approx, exact in pair_with_exact_results(
        result, data_dir, AUC_ROC_SQL, "feature"
    ):
        assert (approx.buyers, approx.non_buyers) == (
            exact["buyers"],
            exact["non_buyers"],
        )
        assert approx.approx_auc == pytest.approx(exact["auc"], abs=0.0024)
