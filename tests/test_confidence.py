from tests.datasets import Interaction
from tests.support import assert_rows_equal, features
from tillscope.operators.confidence import conversion_confidence


def make_user_events(user_id, brand, views, purchases):
    event_types = ["view"] * views + ["purchase"] * purchases
    return [
        Interaction(event_type=event_type, brand=brand, user_id=user_id)
        for event_type in event_types
    ]


def test_standard_error_is_clustered_by_user(spark):
    events = [
        *make_user_events(1, "light", 10, 1),
        *make_user_events(2, "light", 10, 3),
        *make_user_events(1, "heavy", 100, 10),
        *make_user_events(2, "heavy", 100, 30),
        *make_user_events(1, "rare", 10, 0),
        *make_user_events(2, "rare", 10, 2),
        *make_user_events(1, "one user", 4, 1),
        *make_user_events(1, "unseen", 0, 1),
        *make_user_events(2, "unseen", 0, 2),
    ]
    margin = 10 * 1.959963984540054
    assert_rows_equal(
        conversion_confidence(features(spark, events), "brand"),
        [
            ("light", 2, 20, 4, 20.0, 10.0, 20 - margin, 20 + margin),
            ("heavy", 2, 200, 40, 20.0, 10.0, 20 - margin, 20 + margin),
            ("rare", 2, 20, 2, 10.0, 10.0, 0.0, 10 + margin),
            ("one user", 1, 4, 1, 25.0, None, None, None),
            ("unseen", 2, 0, 3, None, None, None, None),
        ],
    )
