from datetime import date

from tests.datasets import Interaction, time_after
from tests.support import assert_rows_equal, features
from tillscope.operators.trends import daily_anomalies, growth_accounting


def make_visits(user_id, *day_offsets):
    return [
        Interaction(time_after(days=offset), user_id=user_id) for offset in day_offsets
    ]


def test_growth_accounting_classifies_weekly_active_user_changes(spark):
    invalid_time_events = [*make_visits(3, -8000), Interaction(None, user_id=4)]
    events = [
        *make_visits(1, 0, 6, 7, 28),
        *make_visits(2, 1),
        *make_visits(3, 13),
        *invalid_time_events,
    ]
    assert_rows_equal(
        growth_accounting(features(spark, events)),
        [
            (date(2024, 3, 4), 2, 2, 0, 0, 0, True),
            (date(2024, 3, 11), 2, 1, 1, 0, 1, True),
            (date(2024, 3, 18), 0, 0, 0, 0, 2, True),
            (date(2024, 4, 1), 1, 0, 0, 1, 0, False),
        ],
    )


def test_daily_anomalies_flags_drops_and_spikes_but_not_seasonality_or_noise(spark):
    views_by_day = {day: 90 if day % 7 == 5 else 30 for day in range(36)}
    views_by_day |= {22: 0, 23: 60, 24: 50, 35: 1}
    events = [
        event
        for day, count in views_by_day.items()
        for event in make_visits(1, *[day] * count)
    ]
    results = daily_anomalies(features(spark, events + make_visits(2, -8000))).collect()
    assert len(results) == 36 * 3
    assert sum(row.verdict == "too_early" for row in results) == 21 * 3
    assert_rows_equal(
        [row for row in results if row.verdict not in ("normal", "too_early")],
        [
            (date(2024, 3, 26), "views", 0, 30.0, "drop"),
            (date(2024, 3, 27), "views", 60, 30.0, "spike"),
            (date(2024, 4, 8), "views", 1, 30.0, "unfinished"),
        ],
    )
