from collections import Counter, defaultdict

import pytest

from tests.datasets import Interaction
from tests.support import assert_rows_equal, query_duckdb, features, count_shuffled_rows
from tillscope.operators.recommendations import recommend_products
from tillscope.plans import models
from tillscope.plans.inputs import HISTORY_SQL, UPLOADS_SQL


def products_by_user(data_dir, table):
    user_products = defaultdict(set)
    for user, product in query_duckdb(
        data_dir, f"SELECT user_id, product_id FROM {table}"
    ).fetchall():
        user_products[user].add(product)
    return user_products


def test_top_k_recommendations_match_brute_force_scoring(spark, cluster_plans):
    seen_by_user = {
        user: {user * step % 97 for step in range(1, 2 + user % 40)}
        for user in range(120)
    }
    seen_by_user |= {500: set(range(94)), 501: set(range(97))}
    events = [
        Interaction(None, "cart", product, category, user_id=user)
        for user, products in seen_by_user.items()
        for product in products
        for category in (f"D{product % 5}.x", None, None)
    ]
    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    dept_totals = Counter(product % 5 for product in popularity.elements())
    expected = []
    for user, seen in seen_by_user.items():
        affinity = Counter(product % 5 for product in seen)
        weights = {
            dept: affinity[dept] / total + 3 / dept_totals.total()
            for dept, total in dept_totals.items()
        }
        scores = {
            p: count * weights[p % 5] / (len(seen) + 3)
            for p, count in popularity.items()
        }
        assert sum(scores.values()) == pytest.approx(1)
        top_products = sorted(
            scores.keys() - seen, key=lambda product: (-scores[product], product)
        )[:10]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    assert_rows_equal(recommend_products(features(spark, events)), expected)


def make_browsing_df(spark, num_users):
    """Create four interactions per user, drawn from 300 products in three departments."""
    return spark.range(4 * num_users).selectExpr(
        "id DIV 4 AS user_id",
        "pmod(xxhash64(id), 300) AS product_id",
        "concat('d', product_id % 3) AS category_code",
    )


def test_candidates_are_not_shuffled(spark, cluster_plans):
    recommendations_df = recommend_products(make_browsing_df(spark, 2_000))
    assert count_shuffled_rows(recommendations_df) < 5 * 2_000
    assert recommendations_df.count() == 10 * 2_000


def test_recommendations_match_with_and_without_broadcast(spark):
    events_df = make_browsing_df(spark, 200)
    assert_rows_equal(
        recommend_products(events_df, broadcast_shelves=2),
        recommend_products(events_df),
    )


def test_recommendations_beat_popularity_baseline_on_future_events(spark, medium_dir):
    seen_by_user, future_by_user = (
        products_by_user(medium_dir, table) for table in (HISTORY_SQL, UPLOADS_SQL)
    )
    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        user: [p for p in ranked_products if p not in seen][:10]
        for user, seen in seen_by_user.items()
    }

    rows = models.product_recommendations(spark, medium_dir).collect()
    assert Counter(row.user_id for row in rows) == Counter(
        {u: len(ps) for u, ps in baseline.items()}
    )
    assert not any(row.product_id in seen_by_user[row.user_id] for row in rows)
    assert all(
        row.hit == (row.product_id in future_by_user[row.user_id]) for row in rows
    )
    baseline_hits = sum(
        len(future_by_user[user].intersection(products))
        for user, products in baseline.items()
    )
    assert sum(row.hit for row in rows) > 1.25 * baseline_hits


def test_recommendations_handle_edge_case_and_empty_inputs(
    spark, awkward_dir, empty_dir
):
    assert models.product_recommendations(spark, empty_dir).isEmpty()
    counts_df = (
        models.product_recommendations(spark, awkward_dir).groupBy("user_id").count()
    )
    assert_rows_equal(
        counts_df, [(user, 10) for user in products_by_user(awkward_dir, HISTORY_SQL)]
    )
