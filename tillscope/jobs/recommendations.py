"""Publish per-user recommendations, evaluated against each user's later interactions."""

from pyspark.sql import DataFrame

from tillscope.operators.recommendations import mark_hits, recommend_products
from tillscope.storage.store import Table, publish

RECOMMENDATIONS = Table(
    "recommendations",
    "user_id bigint, position int, product_id bigint, score double, hit boolean",
)


def publish_recommendations(
    history: DataFrame, holdout: DataFrame, output_path: str, k: int = 10
) -> DataFrame:
    """Recommend from ``history`` only, flag hits in ``holdout`` and return the published table."""
    return publish(
        mark_hits(recommend_products(history, k), holdout), RECOMMENDATIONS, output_path
    )
