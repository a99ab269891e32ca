from datetime import date

from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features
from tillscope.operators.loyalty import (
    brand_loyalty,
    repurchase_curve,
    segment_backtest,
)


def make_purchases(user_id, *days, price=200.0):
    return [
        Interaction(time_after(days=day), "purchase", price=price, user_id=user_id)
        for day in days
    ]


def test_purchases_after_cutoff_affect_outcome_but_not_segment(spark):
    last_event = Interaction(time_after(days=14), user_id=9)
    undated_purchase = Interaction(None, "purchase", user_id=3)
    events = [
        *make_purchases(1, 0, 0, 0),
        *make_purchases(2, 0, 1, 14),
        *make_purchases(3, 0),
        *make_purchases(4, 1),
        undated_purchase,
        last_event,
    ]
    assert_rows_equal(
        segment_backtest(features(spark, events)),
        [
            ("VIP", date(2024, 3, 4), 1, 0, 0.0, 0.0, 0.0),
            ("Active", date(2024, 3, 4), 2, 1, 50.0, 400.0, 200.0),
        ],
    )


def test_repurchase_curve_censors_buyers_at_end_of_data(spark):
    repeat_buyer_events = [*make_purchases(1, 0, 2, 3), *make_purchases(2, 5, 10)]
    # A second purchase on the same day does not count as a repurchase.
    censored_buyer_events = [
        *make_purchases(3, 0, 0),
        *make_purchases(4, 7),
        *make_purchases(5, 10),
    ]
    assert_rows_equal(
        repurchase_curve(features(spark, repeat_buyer_events + censored_buyer_events)),
        [
            (0, 5, 0, 0.0),
            (2, 4, 1, 25.0),
            (3, 3, 0, 25.0),
            (5, 2, 1, 62.5),
            (10, 1, 0, 62.5),
        ],
    )


def test_repurchase_curve_ignores_outlier_timestamps(spark):
    valid_events = [
        *make_purchases(1, 0, 2),
        *make_purchases(2, 5),
        *make_purchases(3, 10),
    ]
    past_outliers = [*make_purchases(2, -8000), *make_purchases(4, -8000)]
    future_outliers = make_purchases(3, 101)
    expected = [(0, 3, 0, 0.0), (2, 2, 1, 50.0), (5, 1, 0, 50.0)]
    assert_rows_equal(repurchase_curve(features(spark, valid_events)), expected)
    assert_rows_equal(
        repurchase_curve(
            features(spark, valid_events + past_outliers + future_outliers)
        ),
        expected,
    )


def test_retention_requires_same_brand_on_next_purchase_day_in_department(spark):
    def make_purchase(user_id, day, brand, category="desk.pen"):
        return Interaction(
            time_after(days=day), "purchase", 1, category, brand, user_id=user_id
        )

    retained = [
        make_purchase(1, 0, "acme"),
        make_purchase(1, 1, "bolt", "garden"),
        make_purchase(1, 2, "acme", "desk"),
    ]
    switched = [
        make_purchase(2, 0, "acme"),
        make_purchase(2, 1, "bolt"),
        make_purchase(2, 2, "acme"),
    ]
    multi_brand = [
        make_purchase(3, day, brand) for day in range(5) for brand in ("acme", "bolt")
    ]
    churned = [
        *[make_purchase(4, 0, "acme")] * 2,
        make_purchase(4, 1, None),
        make_purchase(4, -8000, "bolt"),
    ]
    assert_rows_equal(
        brand_loyalty(features(spark, retained + switched + multi_brand + churned)),
        [
            ("desk", "acme", 4, 3, 2, 200 / 3),
            ("desk", "bolt", 2, 2, 1, 50.0),
            ("garden", "bolt", 1, 0, 0, None),
        ],
    )
