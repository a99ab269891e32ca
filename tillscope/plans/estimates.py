"""Approximate queries for event logs too large to count or rank exactly."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import evaluation, sketches
from tillscope.plans.inputs import history
from tillscope.plans.users import user_features


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts per brand."""
    return sketches.brand_reach(history(spark, data_dir))


def approx_user_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per user."""
    return sketches.user_unique_products(history(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and trailing-month active users."""
    return sketches.active_users(history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles of view, cart and purchase events per department."""
    return sketches.price_quantiles(history(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of all views."""
    return sketches.hot_products(history(spark, data_dir))


def approx_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each user feature from a 1,000-point curve."""
    return evaluation.approx_feature_aucs(user_features(spark, data_dir))
