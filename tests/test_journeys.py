from datetime import timedelta
from itertools import product

from tests.datasets import BASE_TIME, Interaction, time_after
from tests.support import assert_rows_equal, features
from tillscope.operators import journeys
from tillscope.operators.sessions import user_sessions, visit_conversion
from tillscope.rules import FUNNEL_EVENTS


def test_ordered_funnel_over_all_short_event_sequences(spark):
    sequences = [
        sequence for n in range(1, 7) for sequence in product(FUNNEL_EVENTS, repeat=n)
    ]
    events = [
        Interaction(time_after(minutes=minute), event_type, product_id=product_id)
        for product_id, sequence in enumerate(sequences)
        for minute, event_type in enumerate(sequence)
    ]

    def contains_subsequence(sequence, stages):
        remaining = iter(sequence)
        return all(stage in remaining for stage in stages)

    expected = [
        (
            n,
            sum(
                contains_subsequence(sequence, FUNNEL_EVENTS[:n])
                for sequence in sequences
            ),
            1,
        )
        for n in (1, 2, 3)
    ]
    funnel_df = journeys.ordered_funnel(features(spark, events))
    assert_rows_equal(funnel_df.select("position", "pairs", "users"), expected)


def test_events_with_equal_timestamps_count_as_ordered(spark):
    df = features(
        spark, [Interaction(BASE_TIME, event_type) for event_type in FUNNEL_EVENTS]
    )
    assert [stage.pairs for stage in journeys.ordered_funnel(df).collect()] == [1, 1, 1]
    assert journeys.direct_buys(df).first().direct_purchases == 0
    assert journeys.abandoned_carts(df).isEmpty()


def test_purchases_after_cart_event_for_same_product_are_not_direct(spark):
    purchases = [
        Interaction(time_after(hours=hours), "purchase") for hours in (-1, 1, 2)
    ]
    df = features(spark, [Interaction(BASE_TIME, "cart", brand="other"), *purchases])
    assert_rows_equal(journeys.direct_buys(df), [("acme", 3, 1, 100 / 3, 10.0)])


def test_only_carts_after_last_purchase_are_abandoned(spark):
    carts = [(-1, 99.0), (1, 50.0), (2, 7.0), (2, 8.0)]
    events = [
        Interaction(time_after(hours=hours), "cart", price=price)
        for hours, price in carts
    ]
    abandoned_df = journeys.abandoned_carts(
        features(spark, [*events, Interaction(BASE_TIME, "purchase")])
    )
    assert_rows_equal(
        abandoned_df, [(1, 1, 3, time_after(hours=1), time_after(hours=2), 8.0)]
    )


def test_time_to_purchase_percentiles_are_not_interpolated(spark):
    purchases = [
        Interaction(time_after(seconds=n + 0.9), "purchase")
        for n in (-5, *range(1, 11))
    ]
    df = features(
        spark, [Interaction(BASE_TIME), Interaction(time_after(seconds=1)), *purchases]
    )
    assert_rows_equal(journeys.time_to_purchase(df), [("budget", 11, 10, 5.5, 5, 9)])


def test_session_splits_only_when_inactivity_exceeds_gap(spark):
    after_timeout = time_after(minutes=60, microseconds=1)
    df = features(
        spark,
        [
            Interaction(time)
            for time in (BASE_TIME, BASE_TIME, time_after(minutes=30), after_timeout)
        ],
    )
    assert_rows_equal(
        user_sessions(df).select("session_start", "session_end", "total_events"),
        [(BASE_TIME, time_after(minutes=30), 3), (after_timeout, after_timeout, 1)],
    )
    assert user_sessions(df, gap=timedelta(minutes=29)).count() == 3


def test_session_has_no_maximum_duration(spark):
    df = features(
        spark, [Interaction(time_after(minutes=29 * step)) for step in range(1000)]
    )
    assert [session.total_events for session in user_sessions(df).collect()] == [1000]


def test_session_is_attributed_to_its_starting_time_segment(spark):
    events_spanning_noon = [
        Interaction(time_after(minutes=-10)),
        Interaction(BASE_TIME, "cart"),
        Interaction(BASE_TIME, "purchase"),
    ]
    bounce = Interaction(time_after(hours=-3))
    sessions_df = user_sessions(features(spark, [*events_spanning_noon, bounce]))
    assert_rows_equal(
        visit_conversion(sessions_df), [("morning", 2, 1, 1, 1, 50.0, 300.0, 5.0)]
    )
