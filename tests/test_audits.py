"""Brand and price audit tests. The misspelt brands and invalid prices are synthetic."""

import math

from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features
from tillscope.operators.audits import brand_spellings, price_audit
from tillscope.operators.pricing import price_change_response


def test_brand_matching_normalises_case_whitespace_and_unicode_but_not_accents(
    spark, cluster_plans
):
    composed = "écru"
    decomposed = "e\N{COMBINING ACUTE ACCENT}cru"
    brands = [composed, composed, decomposed, " ÉCRU ", "ecru"]
    purchases = [Interaction(event_type="purchase", brand=brand) for brand in brands]
    assert_rows_equal(
        brand_spellings(features(spark, purchases)),
        [
            (composed, composed, 3, 2, 20.0, 40.0),
            (decomposed, composed, 3, 1, 10.0, 40.0),
            (" ÉCRU ", composed, 3, 1, 10.0, 40.0),
        ],
    )


def test_price_audit_compares_against_most_common_valid_price(spark):
    views = [Interaction(price=20.0)] * 2 + [Interaction(price=None)] * 5
    prices = [-20.0, 0.0, 1.99, 2.0, 200.0, 200.01]
    purchases = [Interaction(event_type="purchase", price=price) for price in prices]
    unpriced_purchase = Interaction(event_type="purchase", product_id=2, price=None)
    assert_rows_equal(
        price_audit(features(spark, [*views, *purchases, unpriced_purchase])),
        [
            ("negative", 1, 1, -20.0, 20.0),
            ("zero_or_missing", 7, 2, 0.0, 20.0),
            ("too_low", 1, 1, 1.99, 20.0),
            ("plausible", 4, 2, 202.0, 40.0),
            ("too_high", 1, 1, 200.01, 20.0),
        ],
    )


def test_brands_with_lookalike_characters_stay_distinct(spark):
    brands = ["x2", "x²", "1", "①", "かな", "カナ", "z", "ｚ"]
    assert brand_spellings(
        features(spark, [Interaction(brand=brand) for brand in brands])
    ).isEmpty()
    soft_hyphen_events = [Interaction(brand="ac\N{SOFT HYPHEN}me"), Interaction()]
    assert brand_spellings(features(spark, soft_hyphen_events)).count() == 2


def test_infinite_price_is_never_plausible(spark):
    purchases = [
        Interaction(event_type="purchase"),
        Interaction(None, "purchase", 2, price=math.inf),
    ]
    assert_rows_equal(
        price_audit(features(spark, purchases)),
        [("plausible", 1, 1, 10.0, 10.0), ("infinite", 1, 1, math.inf, 0.0)],
    )


def test_price_change_response_ignores_outlier_prices(spark):
    weekly_views = [
        Interaction(time_after(weeks=n), price=price)
        for n, price in enumerate([20.0, 20.0, 25.0])
    ]
    outliers = [
        Interaction(time_after(weeks=week), "cart", price=99_999.99) for week in (1, 3)
    ]
    expected_metrics = (1, 1, 0, 0.0, 1, 0, 0.0)
    assert_rows_equal(
        price_change_response(features(spark, weekly_views + outliers)),
        [
            ("budget", "steady", *expected_metrics),
            ("budget", "rise", *expected_metrics),
        ],
    )
