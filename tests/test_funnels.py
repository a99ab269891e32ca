import pytest

from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features, make_interactions_df
from tillscope.operators import funnels, panels, revenue
from tillscope.operators.cleaning import enrich
from tillscope.operators.tallies import pre_aggregate
from tillscope.plans.inputs import history
from tillscope.rules import DayParts


def make_events(**counts):
    return [
        Interaction(event_type=event_type)
        for event_type, count in counts.items()
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            {"view": 10, "cart": 2, "purchase": 3, "View": 1},
            (10, 2, 3, 20.0, 30.0, -50.0),
        ),
        ({"cart": 2}, (0, 2, 0, 200.0, 0.0, 100.0)),
        ({"purchase": 3}, (0, 0, 3, 0.0, 300.0, -300.0)),
    ],
)
def test_funnel_rates(spark, counts, expected):
    assert_rows_equal(
        funnels.funnel(features(spark, make_events(**counts))), [expected]
    )


def test_time_conversion_adds_one_to_denominator_and_zero_fills_missing_types(spark):
    df = features(
        spark, [*make_events(view=3, purchase=1), Interaction(None, "wishlist")]
    )
    expected = [("afternoon", 3, 0, 1, 25.0), ("night", 0, 0, 0, 0.0)]
    assert_rows_equal(funnels.time_conversion(df), expected)


def test_best_time_segment_breaks_ties_by_name(spark):
    df = features(
        spark,
        [Interaction(time_after(hours=hours), "purchase") for hours in (-3, 7, 11)],
    )
    assert_rows_equal(funnels.best_time_segment(df), [("evening", 100.0)])
    assert funnels.brand_funnel(df).first().best_time_segment == "evening"


def test_trailing_week_counts_calendar_days_not_rows(spark):
    events = [
        Interaction(time_after(days=0), "purchase"),
        Interaction(time_after(days=6)),
        Interaction(time_after(days=7)),
    ]
    days = funnels.daily_funnel(features(spark, events)).orderBy("event_date").collect()
    assert [day.view_to_purchase_7d for day in days] == [100.0, 100.0, 0.0]


def test_category_funnel_counts_distinct_buyers_per_level(spark):
    events = [
        Interaction(event_type="purchase", category_code=code)
        for code in ("a..b", "a.c")
    ]
    funnel_df = funnels.category_funnel(features(spark, events))
    assert_rows_equal(
        funnel_df.select("category_path", "depth", "purchases", "buyers"),
        [("a", 1, 2, 1), ("a.", 2, 1, 1), ("a..b", 3, 1, 1), ("a.c", 2, 1, 1)],
    )


def test_conversion_cube_uses_custom_day_parts(spark):
    day_parts = DayParts((("open", 9, 17),), "closed")
    df = enrich(
        make_interactions_df(spark, [Interaction(), Interaction(time_after(hours=9))]),
        day_parts,
    )
    cube_df = funnels.conversion_cube(df, day_parts).where(
        "day_type = 'all' AND price_category = 'all'"
    )
    assert_rows_equal(
        cube_df.select("time_segment", "views", "users"),
        [("open", 1, 1), ("closed", 1, 1), ("all", 2, 1)],
    )


@pytest.mark.parametrize(
    "report",
    [
        funnels.funnel,
        funnels.time_conversion,
        revenue.top_brands,
        revenue.revenue_by_price_category,
    ],
)
def test_pre_aggregation_preserves_report_results(spark, awkward_dir, report):
    df = history(spark, awkward_dir)
    assert_rows_equal(report(pre_aggregate(df)), report(df))


def test_time_panel_lists_every_time_segment(spark):
    panel_df = panels.time_conversion_panel(features(spark, make_events(purchase=1)))
    assert_rows_equal(
        panel_df.select("label", "position", "value"),
        [
            ("morning", 1, 0.0),
            ("afternoon", 2, 100.0),
            ("evening", 3, 0.0),
            ("night", 4, 0.0),
        ],
    )


def test_price_panel_positions_are_consecutive_when_band_has_no_sales(spark):
    events = [Interaction(event_type="purchase", price=price) for price in (900.0, 1.0)]
    panel_df = panels.price_categories_panel(features(spark, events))
    assert_rows_equal(
        panel_df.select("label", "position"), [("budget", 1), ("premium", 2)]
    )
