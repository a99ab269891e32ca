import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.datasets import BASE_TIME, Interaction, time_after
from tests.support import assert_rows_equal, features, pairwise_auc
from tillscope.operators import evaluation, users
from tillscope.sources.literals import create_literal_df

BROWSING = [
    Interaction(price=30.0),
    Interaction(time_after(days=5), "cart", price=None),
    Interaction(None, "wishlist", product_id=2, price=60.0),
]
BROWSING_FEATURES = (3, 2, 1, 1, 1, 30.0, 60.0, 3, 0.5)


def test_user_features_include_all_event_types(spark):
    assert_rows_equal(
        users.user_features(features(spark, BROWSING)), [(1, *BROWSING_FEATURES, 0, 0)]
    )


def test_purchases_change_only_the_label_of_leak_free_features(spark):
    purchases = [
        Interaction(time_after(days=6), "purchase", 3, price=900.0, user_id=user_id)
        for user_id in (1, 2)
    ]
    events_df = features(spark, BROWSING + purchases)
    assert_rows_equal(
        users.leak_free_user_features(events_df), [(1, *BROWSING_FEATURES, 1)]
    )
    assert users.user_features(events_df).count() == 2


def test_features_include_cutoff_date_and_label_uses_later_dates(spark):
    events = [
        Interaction(BASE_TIME, "purchase", user_id=1),
        Interaction(BASE_TIME, user_id=2),
        Interaction(time_after(hours=12), "purchase", user_id=2),
        Interaction(time_after(days=14), user_id=3),
    ]
    features_df = users.point_in_time_features(features(spark, events))
    assert_rows_equal(
        features_df.select("user_id", "cutoff_date", "total_events", "purchased"),
        [(1, date(2024, 3, 4), 1, 0), (2, date(2024, 3, 4), 1, 1)],
    )


@pytest.mark.parametrize(
    ("light_users", "expected"),
    [(99, [("regular", 1, 99), ("heavy", 1, 1)]), (98, [("regular", 5, 99)])],
)
def test_heavy_users_exceed_99th_percentile(spark, light_users, expected):
    events = [Interaction(user_id=user_id) for user_id in range(light_users)] + [
        Interaction(user_id=-1)
    ] * 5
    impact_df = users.heavy_user_impact(features(spark, events))
    assert_rows_equal(impact_df.select("user_group", "threshold", "users"), expected)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([(1, 1), (1, 0), (1, 0), (0, 1), (0, 0)], (1, 1, 2, 1, 0.4, 0.5, 1 / 3, 0.4)),
        ([(1, 0), (0, 0)], (0, 0, 1, 1, 0.5, 0.0, 0.0, 0.0)),
        ([(0, 1)], (0, 1, 0, 0, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_classification_metrics(spark, outcomes, expected):
    predictions_df = create_literal_df(spark, outcomes, "purchased int, prediction int")
    assert_rows_equal(evaluation.classification_metrics(predictions_df), [expected])


def test_auc_matches_pairwise_reference(spark, cluster_plans):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    scores = [max(0, rng.randrange(-40, 60) + 20 * label) for label in labels]
    scored_df = create_literal_df(
        spark, zip(labels, scores), "purchased int, score int"
    )
    result = evaluation.area_under_roc(scored_df, "score").first()
    assert result.auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)


def test_auc_is_null_for_single_class(spark):
    buyers_df = spark.range(5).withColumn("purchased", lit(1))
    assert_rows_equal(evaluation.area_under_roc(buyers_df, "id"), [(5, 0, None)])


def test_gains_with_fewer_users_than_deciles(spark):
    rows = [(1, 0.0, 0), (2, 0.0, 1), (3, 0.9, 1)]
    scored_df = create_literal_df(
        spark, rows, "user_id bigint, score double, purchased int"
    )
    assert_rows_equal(
        evaluation.gains_table(scored_df, "score"),
        [(1, 1, 1, 50.0, 1.5), (4, 1, 0, 50.0, 0.0), (7, 1, 1, 100.0, 1.5)],
    )


def test_probability_of_one_falls_in_last_calibration_bin(spark):
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.9, 0), (1.0, 1)]
    assert_rows_equal(
        evaluation.calibration(
            create_literal_df(spark, rows, "probability double, purchased int")
        ),
        [(0.0, 2, 1, 2.5, 50.0), (0.1, 1, 0, 10.0, 0.0), (0.9, 2, 1, 95.0, 50.0)],
    )
