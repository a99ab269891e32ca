from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features, make_interactions_df
from tillscope.operators import revenue
from tillscope.operators.pricing import price_change_response


def make_purchase(brand, price, product=1):
    return Interaction(
        event_type="purchase", brand=brand, price=price, product_id=product
    )


def test_top_brands_breaks_ties_alphabetically(spark):
    # Summed as floating-point dollars, 0.1 + 0.2 would slightly exceed 0.3.
    events = [
        make_purchase("first", 5.0),
        make_purchase("b", 0.1),
        make_purchase("b", 0.2),
        make_purchase("a", 0.3),
    ]
    assert_rows_equal(
        revenue.top_brands(features(spark, events), k=2),
        [("first", 1, 5.0, 1, 5.0), ("a", 2, 0.3, 1, 0.3)],
    )


def test_brand_ranking_includes_zero_and_negative_revenue(spark):
    events = [
        make_purchase(None, 2.0),
        make_purchase("free", None),
        make_purchase("refunds", -3.0),
        Interaction(brand="unsold"),
    ]
    assert_rows_equal(
        revenue.brand_revenue(features(spark, events)),
        [("unknown", 2.0, 1), ("free", 0.0, 2), ("refunds", -3.0, 3)],
    )


def test_product_share_is_relative_to_total_brand_revenue(spark):
    events = [
        make_purchase("a", 6.0, 1),
        make_purchase("a", 4.0, 2),
        make_purchase("b", 1.0, 1),
        make_purchase("b", -1.0, 2),
    ]
    assert_rows_equal(
        revenue.top_products_per_brand(features(spark, events), k=1),
        [("a", 1, 1, 6.0, 1, 60.0), ("b", 1, 1, 1.0, 1, None)],
    )


def test_cumulative_share_can_exceed_100_percent_before_refunds(spark):
    events = [
        make_purchase("a", 3.0, 2),
        make_purchase("a", 3.0, 1),
        make_purchase("a", -2.0, 3),
    ]
    assert_rows_equal(
        revenue.product_pareto(features(spark, events)),
        [(1, 3.0, 1, 3.0, 75.0), (2, 3.0, 2, 6.0, 150.0), (3, -2.0, 3, 4.0, 100.0)],
    )


def test_only_missing_brands_are_backfilled(spark):
    views = [Interaction(brand="usual"), Interaction(brand="usual")]
    events = [
        *views,
        make_purchase(None, 1.0),
        make_purchase("rare", 2.0),
        make_purchase(None, 4.0, product=2),
    ]
    assert_rows_equal(
        revenue.backfilled_brand_revenue(make_interactions_df(spark, events)),
        [("usual", 1.0, 1, 1), ("rare", 2.0, 1, 0), ("unknown", 4.0, 1, 0)],
    )


def test_prices_are_compared_only_between_consecutive_weeks(spark):
    price_by_week = {0: 50.0, 1: 49.0, 2: 40.0, 4: 400.0, 5: 408.01}
    events = [
        Interaction(time_after(weeks=week), price=price)
        for week, price in price_by_week.items()
    ]
    null_price_purchase = Interaction(time_after(weeks=2), "purchase", price=None)
    assert_rows_equal(
        price_change_response(features(spark, [*events, null_price_purchase])),
        [
            ("mid-range", "steady", 1, 1, 0, 0.0, 1, 0, 0.0),
            ("budget", "cut", 1, 1, 0, 0.0, 1, 1, 100.0),
            ("premium", "rise", 1, 1, 0, 0.0, 1, 0, 0.0),
        ],
    )
